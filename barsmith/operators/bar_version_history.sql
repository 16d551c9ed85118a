-- Delivered versions of each bar: a delivery that differs from the one before begins a version.
WITH told AS (
    SELECT DISTINCT date, ticker, fetched_at, fetch_id, round_even(open * 1e6, 0) / 1e6 AS open,
           round_even(high * 1e6, 0) / 1e6 AS high, round_even(low * 1e6, 0) / 1e6 AS low,
           round_even(close * 1e6, 0) / 1e6 AS close, round_even(adj_close * 1e6, 0) / 1e6 AS adj_close, volume
    FROM bar_feed
    WHERE date IS NOT NULL AND ticker IS NOT NULL
      AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
      AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
      AND adj_close IS NOT NULL AND NOT isnan(adj_close) AND volume IS NOT NULL AND NOT isnan(volume)
),
once AS (SELECT * FROM told QUALIFY count(*) OVER (PARTITION BY date, ticker, fetched_at, fetch_id) = 1),
marked AS (
    SELECT *, lag((open, high, low, close, adj_close, volume)) OVER bar IS DISTINCT FROM (open, high, low, close, adj_close, volume) AS begins
    FROM once WINDOW bar AS (PARTITION BY date, ticker ORDER BY fetched_at, fetch_id)
),
numbered AS (
    SELECT *, CAST(sum(begins::INT) OVER (PARTITION BY date, ticker ORDER BY fetched_at, fetch_id) AS BIGINT) AS version_no FROM marked
)
SELECT date, ticker, version_no, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY date, ticker ORDER BY version_no) AS valid_to,
       open, high, low, close, adj_close, volume, count(*) AS n_deliveries
FROM numbered GROUP BY date, ticker, version_no, open, high, low, close, adj_close, volume
