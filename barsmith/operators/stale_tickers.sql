-- Universe tickers whose last complete source bar is before the last market day, or who have none.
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
cal AS (SELECT DISTINCT date FROM complete),
last AS (SELECT u.ticker, max(c.date) AS last_date
         FROM (SELECT DISTINCT ticker FROM ticker_universe) u LEFT JOIN complete c ON c.ticker = u.ticker
         GROUP BY u.ticker)
SELECT l.ticker, l.last_date,
       CAST((SELECT count(*) FROM cal WHERE l.last_date IS NULL OR cal.date > l.last_date) AS BIGINT) AS days_behind
FROM last l
WHERE l.last_date IS NULL OR l.last_date < (SELECT max(date) FROM cal)
