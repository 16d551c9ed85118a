-- Feed rows landed two or more times, identical in every column.
SELECT fetch_id, fetched_at, date, ticker, adj_close, close, high, low, open, volume,
       CAST(count(*) AS BIGINT) AS copies
FROM bar_feed
GROUP BY fetch_id, fetched_at, date, ticker, adj_close, close, high, low, open, volume
HAVING count(*) >= 2
