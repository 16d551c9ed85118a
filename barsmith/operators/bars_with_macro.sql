-- Clean bars with the policy rate, ten-year yield and price index known on each date.
WITH d AS (SELECT DISTINCT * FROM stored_prices),
k AS (SELECT date, ticker FROM d GROUP BY date, ticker HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN k ON k.date = d.date AND k.ticker = d.ticker WHERE d.adj_close > 0),
mdates AS (SELECT DISTINCT date FROM clean),
e AS (SELECT DISTINCT * FROM econ_observations WHERE value IS NOT NULL),
known AS (
    SELECT e.series_id, m.date, arg_max(e.value, (e.obs_date, e.vintage_date)) AS value
    FROM mdates m JOIN e ON e.vintage_date <= m.date AND e.obs_date <= m.date GROUP BY e.series_id, m.date
)
SELECT c.ticker, c.date, c.close, c.adj_close,
       (SELECT value FROM known k WHERE k.series_id = 'RATE_POLICY' AND k.date = c.date) AS policy_rate,
       (SELECT value FROM known k WHERE k.series_id = 'YIELD_10Y' AND k.date = c.date) AS yield_10y,
       (SELECT value FROM known k WHERE k.series_id = 'CPI_INDEX' AND k.date = c.date) AS cpi
FROM clean c
