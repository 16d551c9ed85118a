-- Each distinct landed feed row once.
SELECT DISTINCT * FROM bar_feed
