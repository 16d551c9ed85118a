-- Correlation of daily returns for every pair of tickers a portfolio has validly traded.
WITH d AS (SELECT DISTINCT * FROM stored_prices),
k AS (SELECT date, ticker FROM d GROUP BY date, ticker HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN k ON k.date = d.date AND k.ticker = d.ticker WHERE d.adj_close > 0),
v AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY external_ref ORDER BY trade_id) AS rn,
               CASE WHEN upper(trim(side)) = 'BUY' THEN abs(quantity) ELSE -abs(quantity) END AS shares
        FROM portfolio_trades WHERE upper(trim(side)) IN ('BUY', 'SELL') AND quantity <> 0
    ) WHERE rn = 1
),
rets AS (SELECT ticker, date, adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS ret FROM clean),
held AS (SELECT DISTINCT portfolio_id, ticker FROM v),
pairs AS (SELECT a.portfolio_id, a.ticker AS ticker_a, b.ticker AS ticker_b FROM held a JOIN held b
          ON a.portfolio_id = b.portfolio_id AND a.ticker < b.ticker),
st AS (
    SELECT p.ticker_a, p.ticker_b, count(*) AS n, corr(ra.ret, rb.ret) AS c, var_samp(ra.ret) AS va, var_samp(rb.ret) AS vb
    FROM (SELECT DISTINCT ticker_a, ticker_b FROM pairs) p
    JOIN rets ra ON ra.ticker = p.ticker_a JOIN rets rb ON rb.ticker = p.ticker_b AND rb.date = ra.date
    WHERE ra.ret IS NOT NULL AND rb.ret IS NOT NULL GROUP BY 1, 2
)
SELECT p.portfolio_id, p.ticker_a, p.ticker_b, CAST(coalesce(st.n, 0) AS BIGINT) AS n,
       CASE WHEN st.n >= 20 AND st.va <> 0 AND st.vb <> 0 THEN st.c END AS corr
FROM pairs p LEFT JOIN st ON st.ticker_a = p.ticker_a AND st.ticker_b = p.ticker_b
