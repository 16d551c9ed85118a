-- Beta and correlation of daily returns to the benchmark XBM over common dates.
WITH d AS (SELECT DISTINCT * FROM stored_prices),
k AS (SELECT date, ticker FROM d GROUP BY date, ticker HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN k ON k.date = d.date AND k.ticker = d.ticker WHERE d.adj_close > 0),
rets AS (
    SELECT ticker, date, adj_close,
           lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev_date,
           adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS ret
    FROM clean
),
c AS (SELECT r.ticker, r.ret, b.ret AS bench_ret FROM rets r JOIN rets b ON b.ticker = 'XBM' AND b.date = r.date
      WHERE r.ticker <> 'XBM' AND r.ret IS NOT NULL AND b.ret IS NOT NULL),
g AS (SELECT ticker, count(*) AS n, covar_samp(ret, bench_ret) AS cv, var_samp(bench_ret) AS vb, var_samp(ret) AS vt,
             corr(ret, bench_ret) AS cr FROM c GROUP BY ticker)
SELECT ticker, CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 20 AND vb <> 0 AND vt <> 0 THEN cv / vb END AS beta,
       CASE WHEN n >= 20 AND vb <> 0 AND vt <> 0 THEN cr END AS corr
FROM g
