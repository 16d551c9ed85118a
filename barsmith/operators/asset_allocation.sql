-- Weights by asset class on each portfolio's latest valued date.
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
last AS (SELECT portfolio_id, max(date) AS date FROM pv GROUP BY portfolio_id),
cls AS (SELECT ticker, arg_min_null(asset_class, pos) AS asset_class FROM ticker_universe GROUP BY ticker)
SELECT h.portfolio_id, h.date, coalesce(cls.asset_class, 'unknown') AS asset_class, sum(h.value) AS value,
       CASE WHEN max(pv.market_value) > 0 THEN sum(h.value) / max(pv.market_value) END AS weight
FROM held h JOIN last ON last.portfolio_id = h.portfolio_id AND last.date = h.date
JOIN pv ON pv.portfolio_id = h.portfolio_id AND pv.date = h.date
LEFT JOIN cls ON cls.ticker = h.ticker
WHERE h.value IS NOT NULL
GROUP BY h.portfolio_id, h.date, coalesce(cls.asset_class, 'unknown')
