-- Earliest complete latest-version source bar per universe ticker in [2020-01-01, 2027-01-01).
WITH latest AS (
    SELECT * FROM (
        SELECT *, rank() OVER (PARTITION BY date, ticker ORDER BY fetched_at DESC, fetch_id DESC) AS rk
        FROM bar_feed
    ) WHERE rk = 1
),
complete AS (
    SELECT DISTINCT date, ticker FROM latest
    WHERE date IS NOT NULL AND ticker IS NOT NULL
      AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
      AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
      AND adj_close IS NOT NULL AND NOT isnan(adj_close) AND volume IS NOT NULL AND NOT isnan(volume)
),
uni AS (SELECT ticker, min(pos) AS pos FROM ticker_universe GROUP BY ticker)
SELECT u.ticker, u.pos,
       (SELECT min(c.date) FROM complete c
         WHERE c.ticker = u.ticker AND c.date >= DATE '2020-01-01' AND c.date < DATE '2027-01-01') AS source_min_date
FROM uni u
