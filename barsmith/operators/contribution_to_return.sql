-- Each holding's contribution to its portfolio's monthly return.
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
    SELECT pb.portfolio_id, pb.date, pb.ticker, p.position, c.close,
           CASE WHEN p.position <> 0 AND c.close IS NOT NULL THEN p.position * c.close END AS value
    FROM probe pb
    ASOF LEFT JOIN pos p ON p.portfolio_id = pb.portfolio_id AND p.ticker = pb.ticker AND p.trade_date <= pb.date
    ASOF LEFT JOIN clean c ON c.ticker = pb.ticker AND c.date <= pb.date
),
pv AS (
    SELECT l.portfolio_id, l.date, coalesce(sum(h.value), 0.0) AS market_value
    FROM life l LEFT JOIN held h ON h.portfolio_id = l.portfolio_id AND h.date = l.date
    GROUP BY l.portfolio_id, l.date
),
ends AS (
    SELECT portfolio_id, date, lag(date) OVER (PARTITION BY portfolio_id ORDER BY date) AS prev
    FROM (SELECT portfolio_id, max(date) AS date FROM pv GROUP BY portfolio_id, date_trunc('month', date))
),
tick AS (
    SELECT e.portfolio_id, e.date, e.prev, h.ticker FROM ends e JOIN held h ON h.portfolio_id = e.portfolio_id AND h.date = e.date
    WHERE e.prev IS NOT NULL AND (h.value IS NOT NULL OR EXISTS (
        SELECT 1 FROM v WHERE v.portfolio_id = e.portfolio_id AND v.ticker = h.ticker AND v.trade_date > e.prev AND v.trade_date <= e.date))
)
SELECT t.portfolio_id, CAST(date_trunc('month', t.date) AS DATE) AS month, t.ticker,
       CASE WHEN mp.market_value > 0 THEN
           (coalesce(he.value, 0) - coalesce(hp.value, 0)
            - coalesce((SELECT sum(v.shares * v.price) FROM v WHERE v.portfolio_id = t.portfolio_id AND v.ticker = t.ticker
                          AND v.trade_date > t.prev AND v.trade_date <= t.date AND v.price IS NOT NULL), 0)) / mp.market_value
       END AS contribution
FROM tick t
JOIN held he ON he.portfolio_id = t.portfolio_id AND he.ticker = t.ticker AND he.date = t.date
JOIN held hp ON hp.portfolio_id = t.portfolio_id AND hp.ticker = t.ticker AND hp.date = t.prev
JOIN pv mp ON mp.portfolio_id = t.portfolio_id AND mp.date = t.prev
