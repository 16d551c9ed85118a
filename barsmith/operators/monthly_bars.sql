-- Monthly bars per ticker from clean daily bars.
WITH d AS (SELECT DISTINCT * FROM stored_prices),
k AS (SELECT date, ticker FROM d GROUP BY date, ticker HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN k ON k.date = d.date AND k.ticker = d.ticker WHERE d.adj_close > 0),
rets AS (
    SELECT ticker, date, adj_close,
           lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev_date,
           adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS ret
    FROM clean
)
SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, arg_min(open, date) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, date) AS close, arg_max(adj_close, date) AS adj_close,
       CAST(sum(volume) AS BIGINT) AS volume, CAST(count(*) AS BIGINT) AS n_days
FROM clean GROUP BY ticker, date_trunc('month', date)
