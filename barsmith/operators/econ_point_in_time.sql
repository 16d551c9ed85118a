-- Value of each series known on each market date: latest obs_date, then latest vintage, no look-ahead.
WITH d AS (SELECT DISTINCT * FROM stored_prices),
k AS (SELECT date, ticker FROM d GROUP BY date, ticker HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN k ON k.date = d.date AND k.ticker = d.ticker WHERE d.adj_close > 0),
mdates AS (SELECT DISTINCT date FROM clean),
e AS (SELECT DISTINCT * FROM econ_observations WHERE value IS NOT NULL),
cand AS (
    SELECT e.series_id, m.date, e.obs_date, e.vintage_date, e.value
    FROM mdates m JOIN e ON e.vintage_date <= m.date AND e.obs_date <= m.date
)
SELECT series_id, date, arg_max(obs_date, (obs_date, vintage_date)) AS obs_date,
       arg_max(value, (obs_date, vintage_date)) AS value
FROM cand GROUP BY series_id, date
