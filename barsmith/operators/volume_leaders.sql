-- Ten most traded tickers per calendar month.
WITH d AS (SELECT DISTINCT * FROM stored_prices),
k AS (SELECT date, ticker FROM d GROUP BY date, ticker HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN k ON k.date = d.date AND k.ticker = d.ticker WHERE d.adj_close > 0),
rets AS (
    SELECT ticker, date, adj_close,
           lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev_date,
           adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS ret
    FROM clean
)
SELECT month, CAST(rk AS INTEGER) AS rank, ticker, volume FROM (
    SELECT month, ticker, volume, row_number() OVER (PARTITION BY month ORDER BY volume DESC, ticker) AS rk
    FROM (SELECT CAST(date_trunc('month', date) AS DATE) AS month, ticker, CAST(sum(volume) AS BIGINT) AS volume
          FROM clean GROUP BY 1, 2)) WHERE rk <= 10
