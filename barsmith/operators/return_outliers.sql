-- Returns more than five trailing standard deviations from the trailing mean.
WITH d AS (SELECT DISTINCT * FROM stored_prices),
k AS (SELECT date, ticker FROM d GROUP BY date, ticker HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN k ON k.date = d.date AND k.ticker = d.ticker WHERE d.adj_close > 0),
rets AS (
    SELECT ticker, date, adj_close,
           lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev_date,
           adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS ret
    FROM clean
),
st AS (SELECT ticker, date, ret, count(ret) OVER w AS n, avg(ret) OVER w AS m, stddev_samp(ret) OVER w AS s
       FROM rets WHERE ret IS NOT NULL
       WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 63 PRECEDING AND 1 PRECEDING))
SELECT ticker, date, ret, (ret - m) / s AS z FROM st WHERE n = 63 AND s > 0 AND abs((ret - m) / s) > 5
