-- Annualized volatility of daily returns per ticker and calendar year.
WITH d AS (SELECT DISTINCT * FROM stored_prices),
k AS (SELECT date, ticker FROM d GROUP BY date, ticker HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN k ON k.date = d.date AND k.ticker = d.ticker WHERE d.adj_close > 0),
rets AS (
    SELECT ticker, date, adj_close,
           lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev_date,
           adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS ret
    FROM clean
)
SELECT ticker, CAST(year(date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS n_returns, avg(ret) AS mean_ret,
       CASE WHEN count(*) >= 2 THEN stddev_samp(ret) * sqrt(252) END AS vol
FROM rets WHERE ret IS NOT NULL GROUP BY ticker, year(date)
