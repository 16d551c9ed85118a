-- Runs of expected source dates missing inside each stored ticker's first..last stored dates.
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
span AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM stored_prices GROUP BY ticker),
expected AS (
    SELECT c.ticker, c.date,
           EXISTS (SELECT 1 FROM stored_prices s WHERE s.ticker = c.ticker AND s.date = c.date) AS stored
    FROM complete c JOIN span ON span.ticker = c.ticker AND c.date BETWEEN span.lo AND span.hi
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn_all FROM expected
),
missing AS (
    SELECT *, rn_all - row_number() OVER (PARTITION BY ticker ORDER BY date) AS run FROM numbered WHERE NOT stored
)
SELECT ticker, min(date) AS hole_start, max(date) AS hole_end, CAST(count(*) AS BIGINT) AS missing_days
FROM missing GROUP BY ticker, run
