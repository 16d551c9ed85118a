"""Readers of the landed tables and the partitioned bar store."""
