-- Total and annualized return per ticker over its clean history.
WITH d AS (SELECT DISTINCT * FROM stored_prices),
k AS (SELECT date, ticker FROM d GROUP BY date, ticker HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN k ON k.date = d.date AND k.ticker = d.ticker WHERE d.adj_close > 0),
rets AS (
    SELECT ticker, date, adj_close,
           lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev_date,
           adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS ret
    FROM clean
)
SELECT ticker, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS BIGINT) AS n_dates,
       arg_max(adj_close, date) / arg_min(adj_close, date) - 1 AS total_ret,
       CASE WHEN count(*) >= 2 THEN pow(arg_max(adj_close, date) / arg_min(adj_close, date), 252.0 / (count(*) - 1)) - 1 END AS ann_ret
FROM clean GROUP BY ticker
