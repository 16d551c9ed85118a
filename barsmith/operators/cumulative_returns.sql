-- Growth since each ticker's first clean date.
WITH d AS (SELECT DISTINCT * FROM stored_prices),
k AS (SELECT date, ticker FROM d GROUP BY date, ticker HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN k ON k.date = d.date AND k.ticker = d.ticker WHERE d.adj_close > 0),
rets AS (
    SELECT ticker, date, adj_close,
           lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev_date,
           adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS ret
    FROM clean
)
SELECT ticker, date, min(date) OVER (PARTITION BY ticker) AS first_date,
       adj_close / first_value(adj_close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS cum_ret
FROM clean
