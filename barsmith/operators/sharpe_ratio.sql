-- Annualized Sharpe ratio per ticker and year over the policy rate known at each date.
WITH d AS (SELECT DISTINCT * FROM stored_prices),
k AS (SELECT date, ticker FROM d GROUP BY date, ticker HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN k ON k.date = d.date AND k.ticker = d.ticker WHERE d.adj_close > 0),
rets AS (SELECT ticker, date, adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS ret FROM clean),
mdates AS (SELECT DISTINCT date FROM clean),
e AS (SELECT DISTINCT * FROM econ_observations WHERE value IS NOT NULL AND series_id = 'RATE_POLICY'),
rate AS (
    SELECT m.date, arg_max(e.value, (e.obs_date, e.vintage_date)) AS rate
    FROM mdates m JOIN e ON e.vintage_date <= m.date AND e.obs_date <= m.date GROUP BY m.date
),
ex AS (SELECT r.ticker, r.date, r.ret - rt.rate / 100.0 / 252 AS x FROM rets r JOIN rate rt ON rt.date = r.date WHERE r.ret IS NOT NULL)
SELECT ticker, CAST(year(date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) <> 0 THEN avg(x) / stddev_samp(x) * sqrt(252) END AS sharpe
FROM ex GROUP BY ticker, year(date)
