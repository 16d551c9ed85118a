-- Correlation of monthly ticker returns with monthly changes of each monthly series.
WITH d AS (SELECT DISTINCT * FROM stored_prices),
k AS (SELECT date, ticker FROM d GROUP BY date, ticker HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN k ON k.date = d.date AND k.ticker = d.ticker WHERE d.adj_close > 0),
mb AS (SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(adj_close, date) AS adj FROM clean GROUP BY 1, 2),
mr AS (SELECT a.ticker, a.month, a.adj / b.adj - 1 AS ret FROM mb a JOIN mb b ON b.ticker = a.ticker AND b.month = a.month - INTERVAL 1 MONTH),
lv AS (SELECT series_id, obs_date AS month, arg_max_null(value, vintage_date) AS value
       FROM (SELECT DISTINCT * FROM econ_observations WHERE frequency = 'M') GROUP BY series_id, obs_date),
sc AS (SELECT a.series_id, a.month, a.value / nullif(b.value, 0) - 1 AS change
       FROM lv a JOIN lv b ON b.series_id = a.series_id AND b.month = a.month - INTERVAL 1 MONTH),
j AS (SELECT mr.ticker, sc.series_id, mr.ret, sc.change FROM mr JOIN sc ON sc.month = mr.month
      WHERE mr.ret IS NOT NULL AND sc.change IS NOT NULL)
SELECT p.ticker, p.series_id, CAST(count(j.ret) AS BIGINT) AS n,
       CASE WHEN count(j.ret) >= 12 AND var_samp(j.ret) <> 0 AND var_samp(j.change) <> 0 THEN corr(j.ret, j.change) END AS corr
FROM (SELECT DISTINCT clean.ticker, lv.series_id FROM clean, lv) p
LEFT JOIN j ON j.ticker = p.ticker AND j.series_id = p.series_id
GROUP BY p.ticker, p.series_id
