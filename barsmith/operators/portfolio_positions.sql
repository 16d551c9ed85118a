-- Running share position per portfolio, ticker and trade date from valid trades.
WITH v AS (
    SELECT * FROM portfolio_trades
    WHERE upper(trim(side)) IN ('BUY', 'SELL') AND quantity <> 0
),
once AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY external_ref ORDER BY trade_id) AS rn FROM v) WHERE rn = 1
),
daily AS (
    SELECT portfolio_id, ticker, trade_date,
           sum(CASE WHEN upper(trim(side)) = 'BUY' THEN abs(quantity) ELSE -abs(quantity) END) AS net_shares
    FROM once GROUP BY portfolio_id, ticker, trade_date
)
SELECT portfolio_id, ticker, trade_date, net_shares,
       sum(net_shares) OVER (PARTITION BY portfolio_id, ticker ORDER BY trade_date) AS position
FROM daily
