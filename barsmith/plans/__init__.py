"""End-to-end batch runs over the landed feed and the bar store."""
