-- Market days inside each universe ticker's complete source history without a complete bar.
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
span AS (
    SELECT c.ticker, min(c.date) AS first_date, max(c.date) AS last_date
    FROM complete c WHERE c.ticker IN (SELECT ticker FROM ticker_universe) GROUP BY c.ticker
)
SELECT s.ticker, s.first_date, s.last_date,
       CAST(count(cal.date) FILTER (WHERE c.date IS NULL) AS BIGINT) AS n_missing,
       min(cal.date) FILTER (WHERE c.date IS NULL) AS first_missing
FROM span s
JOIN cal ON cal.date BETWEEN s.first_date AND s.last_date
LEFT JOIN complete c ON c.ticker = s.ticker AND c.date = cal.date
GROUP BY s.ticker, s.first_date, s.last_date
