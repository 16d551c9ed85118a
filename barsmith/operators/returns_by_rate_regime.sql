-- Ticker return statistics per policy-rate regime (rate known now vs 63 market dates earlier).
WITH d AS (SELECT DISTINCT * FROM stored_prices),
k AS (SELECT date, ticker FROM d GROUP BY date, ticker HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN k ON k.date = d.date AND k.ticker = d.ticker WHERE d.adj_close > 0),
rets AS (SELECT ticker, date, adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS ret FROM clean),
mdates AS (SELECT date, row_number() OVER (ORDER BY date) AS idx FROM (SELECT DISTINCT date FROM clean)),
e AS (SELECT DISTINCT * FROM econ_observations WHERE value IS NOT NULL AND series_id = 'RATE_POLICY'),
rate AS (
    SELECT m.date, m.idx, (SELECT arg_max(e.value, (e.obs_date, e.vintage_date)) FROM e
                           WHERE e.vintage_date <= m.date AND e.obs_date <= m.date) AS rate
    FROM mdates m
),
reg AS (
    SELECT a.date, CASE WHEN a.rate > b.rate THEN 'rising' WHEN a.rate < b.rate THEN 'falling' ELSE 'flat' END AS regime
    FROM rate a JOIN rate b ON b.idx = a.idx - 63 WHERE a.rate IS NOT NULL AND b.rate IS NOT NULL
)
SELECT r.ticker, g.regime, CAST(count(*) AS BIGINT) AS n, avg(r.ret) AS mean_ret,
       CASE WHEN count(*) >= 2 THEN stddev_samp(r.ret) * sqrt(252) END AS vol
FROM rets r JOIN reg g ON g.date = r.date WHERE r.ret IS NOT NULL GROUP BY r.ticker, g.regime
