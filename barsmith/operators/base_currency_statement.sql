-- Month-end portfolio values in their own currency, and the effect of exchange rates since the month before.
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
ends AS (
    SELECT p.portfolio_id, p.base_currency, max(m.date) AS date,
           lag(max(m.date)) OVER (PARTITION BY p.portfolio_id ORDER BY max(m.date)) AS before
    FROM portfolios p JOIN (SELECT DISTINCT date FROM clean) m
      ON m.date >= p.inception_date AND (p.closed_on IS NULL OR m.date < p.closed_on)
    GROUP BY p.portfolio_id, p.base_currency, date_trunc('month', m.date)
),
pos AS (
    SELECT e.portfolio_id, e.date, v.ticker, sum(v.shares) AS position
    FROM ends e JOIN v ON v.portfolio_id = e.portfolio_id AND v.trade_date <= e.date
    GROUP BY ALL HAVING sum(v.shares) <> 0
),
held AS (
    SELECT p.portfolio_id, p.date, p.ticker, p.position * c.close AS value
    FROM pos p ASOF JOIN clean c ON c.ticker = p.ticker AND c.date <= p.date
),
rates AS (
    SELECT DISTINCT base_currency AS cur, rate_date, rate FROM fx_rates
    WHERE quote_currency = 'USD' AND base_currency <> 'USD' AND rate > 0 AND NOT isnan(rate)
),
first_entry AS (SELECT ticker, arg_min(currency, pos) AS cur FROM ticker_universe GROUP BY ticker),
curs AS (SELECT DISTINCT cur FROM first_entry UNION SELECT base_currency FROM portfolios UNION SELECT 'USD'),
usd AS (
    SELECT q.cur, q.date, CASE WHEN q.cur = 'USD' THEN 1.0 ELSE r.rate END AS usd
    FROM (SELECT cur, date FROM curs, (SELECT DISTINCT date FROM ends)) q
    ASOF LEFT JOIN rates r ON r.cur = q.cur AND r.rate_date <= q.date
),
factor AS (
    SELECT a.cur, b.cur AS base, a.date, CASE WHEN a.cur = b.cur THEN 1.0 ELSE a.usd / b.usd END AS f
    FROM usd a JOIN usd b ON a.date = b.date
),
valued AS (
    SELECT h.portfolio_id, h.date, h.value, coalesce(e.cur, 'USD') AS cur
    FROM held h LEFT JOIN first_entry e ON e.ticker = h.ticker
)
SELECT e.portfolio_id, e.date, e.base_currency,
       coalesce((SELECT sum(v.value * f.f) FROM valued v JOIN factor f ON f.cur = v.cur AND f.date = v.date
                 WHERE v.portfolio_id = e.portfolio_id AND v.date = e.date AND f.base = e.base_currency), 0.0) AS base_value,
       CASE WHEN e.before IS NOT NULL THEN coalesce((
           SELECT sum(v.value * (g.f - f.f)) FROM valued v
           JOIN factor f ON f.cur = v.cur AND f.date = v.date JOIN factor g ON g.cur = v.cur AND g.base = f.base
           WHERE v.portfolio_id = e.portfolio_id AND v.date = e.before AND f.base = e.base_currency AND g.date = e.date), 0.0)
       END AS currency_effect,
       (SELECT count(*) FROM valued v JOIN factor f ON f.cur = v.cur AND f.date = v.date
        WHERE v.portfolio_id = e.portfolio_id AND v.date = e.date AND f.base = e.base_currency AND f.f IS NULL) AS n_unconverted
FROM ends e
