-- Windows of expected dates neither stored nor read by the next load, per stored universe ticker.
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
uni AS (SELECT ticker, min(pos) AS pos FROM ticker_universe GROUP BY ticker),
smin AS (
    SELECT ticker, min(date) AS source_min_date FROM complete
    WHERE date >= DATE '2020-01-01' AND date < DATE '2027-01-01' GROUP BY ticker
),
cov AS (SELECT ticker, min(date) AS stored_min_date, max(date) AS stored_max_date FROM stored_prices GROUP BY ticker),
plan AS (
    SELECT u.ticker, u.pos,
           CASE WHEN c.stored_max_date IS NULL THEN DATE '2020-01-01'
                WHEN s.source_min_date IS NULL THEN c.stored_max_date
                WHEN c.stored_min_date > s.source_min_date THEN DATE '2020-01-01'
                ELSE c.stored_max_date END AS start_date,
           CASE WHEN c.stored_max_date IS NULL THEN 'new'
                WHEN s.source_min_date IS NULL THEN 'source_empty'
                WHEN c.stored_min_date > s.source_min_date THEN 'backfill'
                ELSE 'incremental' END AS reason,
           s.source_min_date, c.stored_min_date, c.stored_max_date
    FROM uni u LEFT JOIN smin s ON s.ticker = u.ticker LEFT JOIN cov c ON c.ticker = u.ticker
),
numbered AS (
    SELECT e.*, row_number() OVER (PARTITION BY e.ticker ORDER BY e.date) AS rn_all FROM expected e
),
missing AS (
    SELECT n.*, n.rn_all - row_number() OVER (PARTITION BY n.ticker ORDER BY n.date) AS run
    FROM numbered n JOIN plan p ON p.ticker = n.ticker
    WHERE NOT n.stored AND NOT (n.date >= p.start_date AND n.date < DATE '2027-01-01')
)
SELECT ticker, min(date) AS window_start, CAST(max(date) + 1 AS DATE) AS window_end, CAST(count(*) AS BIGINT) AS missing_days
FROM missing GROUP BY ticker, run
