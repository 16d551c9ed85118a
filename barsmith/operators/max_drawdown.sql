-- Largest peak-to-trough fall per ticker with peak and trough dates.
WITH d AS (SELECT DISTINCT * FROM stored_prices),
k AS (SELECT date, ticker FROM d GROUP BY date, ticker HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN k ON k.date = d.date AND k.ticker = d.ticker WHERE d.adj_close > 0),
rets AS (
    SELECT ticker, date, adj_close,
           lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prev_date,
           adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS ret
    FROM clean
),
pk AS (SELECT ticker, date, adj_close, max(adj_close) OVER (PARTITION BY ticker ORDER BY date) AS peak FROM clean),
dd AS (SELECT *, adj_close / peak - 1 AS dd FROM pk),
tr AS (SELECT ticker, min(dd) AS max_drawdown FROM dd GROUP BY ticker),
td AS (SELECT dd.ticker, tr.max_drawdown, min(dd.date) AS trough_date FROM dd JOIN tr ON tr.ticker = dd.ticker AND dd.dd = tr.max_drawdown GROUP BY 1, 2)
SELECT td.ticker, td.max_drawdown,
       (SELECT min(p.date) FROM dd p WHERE p.ticker = td.ticker AND p.date <= td.trough_date
          AND p.adj_close = (SELECT q.peak FROM dd q WHERE q.ticker = td.ticker AND q.date = td.trough_date)) AS peak_date,
       td.trough_date
FROM td
