-- Per download: rows, incomplete rows, tickers, complete tickers and date span.
WITH f AS (
    SELECT *, (date IS NULL OR ticker IS NULL
               OR open IS NULL OR isnan(open) OR high IS NULL OR isnan(high) OR low IS NULL OR isnan(low)
               OR close IS NULL OR isnan(close) OR adj_close IS NULL OR isnan(adj_close)
               OR volume IS NULL OR isnan(volume)) AS incomplete
    FROM bar_feed
)
SELECT fetch_id, max(fetched_at) AS fetched_at, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE incomplete) AS BIGINT) AS incomplete_rows,
       CAST(count(DISTINCT ticker) AS BIGINT) AS tickers,
       CAST(count(DISTINCT ticker) FILTER (WHERE NOT incomplete) AS BIGINT) AS complete_tickers,
       min(date) AS min_date, max(date) AS max_date
FROM f GROUP BY fetch_id
