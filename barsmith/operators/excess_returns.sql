-- Daily return of each ticker against the benchmark XBM on common dates.
WITH d AS (SELECT DISTINCT * FROM stored_prices),
k AS (SELECT date, ticker FROM d GROUP BY date, ticker HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN k ON k.date = d.date AND k.ticker = d.ticker WHERE d.adj_close > 0),
rets AS (
    SELECT ticker, date, adj_close,
           lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev_date,
           adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS ret
    FROM clean
)
SELECT r.ticker, r.date, r.ret, b.ret AS bench_ret, r.ret - b.ret AS excess
FROM rets r JOIN rets b ON b.ticker = 'XBM' AND b.date = r.date
WHERE r.ticker <> 'XBM' AND r.ret IS NOT NULL AND b.ret IS NOT NULL
