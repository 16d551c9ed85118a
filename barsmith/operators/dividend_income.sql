-- Dividends per portfolio, ticker and ex-date; each trade is multiplied by the splits between it and the ex-date.
WITH v AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY external_ref ORDER BY trade_id) AS rn,
               CASE WHEN upper(trim(side)) = 'BUY' THEN abs(quantity) ELSE -abs(quantity) END AS shares
        FROM portfolio_trades WHERE upper(trim(side)) IN ('BUY', 'SELL') AND quantity <> 0
    ) WHERE rn = 1
),
acts AS (
    SELECT * FROM (
        SELECT *, lower(trim(action_type)) AS kind,
               row_number() OVER (PARTITION BY ticker, ex_date, lower(trim(action_type))
                                  ORDER BY announced_at DESC, action_id DESC) AS rn
        FROM corporate_actions
        WHERE lower(trim(action_type)) IN ('dividend', 'split') AND status <> 'cancelled'
    ) WHERE rn = 1
),
earning AS (
    SELECT p.portfolio_id, d.action_id, v.trade_id, any_value(v.shares) * coalesce(product(s.split_to / s.split_from), 1.0) AS shares
    FROM portfolios p
    JOIN v ON v.portfolio_id = p.portfolio_id
    JOIN acts d ON d.kind = 'dividend' AND d.ticker = v.ticker AND v.trade_date < d.ex_date
     AND d.ex_date >= p.inception_date AND (p.closed_on IS NULL OR d.ex_date < p.closed_on)
    LEFT JOIN acts s ON s.kind = 'split' AND s.ticker = v.ticker AND s.split_from > 0 AND s.split_to > 0
     AND v.trade_date < s.ex_date AND s.ex_date <= d.ex_date
    GROUP BY p.portfolio_id, d.action_id, v.trade_id
)
SELECT e.portfolio_id, d.ticker, d.ex_date, d.pay_date, sum(e.shares) AS shares,
       CASE WHEN isnan(d.cash_amount) THEN NULL ELSE sum(e.shares) * d.cash_amount END AS income
FROM earning e JOIN acts d ON d.action_id = e.action_id
GROUP BY e.portfolio_id, d.ticker, d.ex_date, d.pay_date, d.cash_amount
HAVING abs(sum(e.shares)) >= 0.000001
