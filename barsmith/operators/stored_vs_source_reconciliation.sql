-- Per stored ticker and year: stored rows, complete source dates, missing days inside the stored span, restated rows.
WITH latest AS (
    SELECT DISTINCT fetch_id, fetched_at, date, ticker, adj_close, close, high, low, open, volume FROM (
        SELECT *, rank() OVER (PARTITION BY date, ticker ORDER BY fetched_at DESC, fetch_id DESC) AS rk
        FROM bar_feed
    ) WHERE rk = 1
),
complete_rows AS (
    SELECT * FROM latest
    WHERE date IS NOT NULL AND ticker IS NOT NULL
      AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
      AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
      AND adj_close IS NOT NULL AND NOT isnan(adj_close) AND volume IS NOT NULL AND NOT isnan(volume)
),
keys AS (SELECT DISTINCT ticker, date FROM complete_rows WHERE ticker IN (SELECT ticker FROM stored_prices)),
span AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM stored_prices GROUP BY ticker),
missing AS (
    SELECT k.ticker, k.date FROM keys k JOIN span ON span.ticker = k.ticker AND k.date BETWEEN span.lo AND span.hi
    WHERE NOT EXISTS (SELECT 1 FROM stored_prices s WHERE s.ticker = k.ticker AND s.date = k.date)
),
src AS (
    SELECT DISTINCT date, ticker, round_even(open * 1e6, 0) / 1e6 AS open, round_even(high * 1e6, 0) / 1e6 AS high,
           round_even(low * 1e6, 0) / 1e6 AS low, round_even(close * 1e6, 0) / 1e6 AS close,
           round_even(adj_close * 1e6, 0) / 1e6 AS adj_close, volume
    FROM complete_rows
),
single AS (SELECT * FROM src WHERE (date, ticker) IN (SELECT (date, ticker) FROM src GROUP BY date, ticker HAVING count(*) = 1)),
restated AS (
    SELECT s.ticker, s.date FROM (SELECT DISTINCT * FROM stored_prices) s JOIN single r ON r.date = s.date AND r.ticker = s.ticker
    WHERE s.open <> r.open OR s.high <> r.high OR s.low <> r.low OR s.close <> r.close OR s.adj_close <> r.adj_close
       OR CAST(s.volume AS DOUBLE) <> r.volume
),
ty AS (
    SELECT ticker, CAST(year(date) AS INTEGER) AS year FROM stored_prices
    UNION SELECT ticker, CAST(year(date) AS INTEGER) FROM keys
)
SELECT ty.ticker, ty.year,
       CAST((SELECT count(*) FROM stored_prices s WHERE s.ticker = ty.ticker AND year(s.date) = ty.year) AS BIGINT) AS stored_rows,
       CAST((SELECT count(*) FROM keys k WHERE k.ticker = ty.ticker AND year(k.date) = ty.year) AS BIGINT) AS source_bars,
       CAST((SELECT count(*) FROM missing m WHERE m.ticker = ty.ticker AND year(m.date) = ty.year) AS BIGINT) AS missing_days,
       CAST((SELECT count(*) FROM restated r WHERE r.ticker = ty.ticker AND year(r.date) = ty.year) AS BIGINT) AS restated_rows
FROM ty
