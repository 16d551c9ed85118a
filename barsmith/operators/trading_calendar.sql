-- Dates with at least one complete latest-version source bar, and how many tickers have one.
WITH latest AS (
    SELECT * FROM (
        SELECT *, rank() OVER (PARTITION BY date, ticker ORDER BY fetched_at DESC, fetch_id DESC) AS rk
        FROM bar_feed
    ) WHERE rk = 1
)
SELECT date, CAST(count(DISTINCT ticker) AS BIGINT) AS n_tickers FROM latest
WHERE date IS NOT NULL AND ticker IS NOT NULL
  AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
  AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
  AND adj_close IS NOT NULL AND NOT isnan(adj_close) AND volume IS NOT NULL AND NOT isnan(volume)
GROUP BY date
