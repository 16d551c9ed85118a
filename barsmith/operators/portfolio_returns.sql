-- Daily portfolio return net of trading cash flows.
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
mdates AS (SELECT DISTINCT date FROM clean),
life AS (
    SELECT p.portfolio_id, m.date FROM portfolios p JOIN mdates m
      ON m.date >= p.inception_date AND (p.closed_on IS NULL OR m.date < p.closed_on)
),
pos AS (
    SELECT portfolio_id, ticker, trade_date,
           sum(sum(shares)) OVER (PARTITION BY portfolio_id, ticker ORDER BY trade_date) AS position
    FROM v GROUP BY portfolio_id, ticker, trade_date
),
probe AS (
    SELECT l.portfolio_id, l.date, pr.ticker
    FROM life l JOIN (SELECT DISTINCT portfolio_id, ticker FROM v) pr ON pr.portfolio_id = l.portfolio_id
),
held AS (
    SELECT pb.portfolio_id, pb.date, pb.ticker, p.position, c.close
    FROM probe pb
    ASOF LEFT JOIN pos p ON p.portfolio_id = pb.portfolio_id AND p.ticker = pb.ticker AND p.trade_date <= pb.date
    ASOF LEFT JOIN clean c ON c.ticker = pb.ticker AND c.date <= pb.date
),
pv AS (
    SELECT l.portfolio_id, l.date,
           coalesce(sum(h.position * h.close) FILTER (WHERE h.position <> 0 AND h.close IS NOT NULL), 0.0) AS market_value,
           CAST(count(*) FILTER (WHERE h.position <> 0 AND h.close IS NOT NULL) AS BIGINT) AS n_priced
    FROM life l LEFT JOIN held h ON h.portfolio_id = l.portfolio_id AND h.date = l.date
    GROUP BY l.portfolio_id, l.date
),
rows AS (SELECT *, lag(market_value) OVER (PARTITION BY portfolio_id ORDER BY date) AS vprev,
                 lag(date) OVER (PARTITION BY portfolio_id ORDER BY date) AS dprev FROM pv),
fl AS (
    SELECT r.portfolio_id, r.date, coalesce(sum(v.shares * v.price), 0.0) AS flow
    FROM rows r LEFT JOIN v ON v.portfolio_id = r.portfolio_id AND v.trade_date > r.dprev AND v.trade_date <= r.date
                          AND v.price IS NOT NULL
    WHERE r.dprev IS NOT NULL GROUP BY r.portfolio_id, r.date
)
SELECT r.portfolio_id, r.date, fl.flow,
       CASE WHEN r.vprev > 0 THEN (r.market_value - r.vprev - fl.flow) / r.vprev END AS ret
FROM rows r JOIN fl ON fl.portfolio_id = r.portfolio_id AND fl.date = r.date
