-- Booked trades failing basic checks, with the failed checks in order.
WITH d AS (SELECT DISTINCT * FROM stored_prices),
k AS (SELECT date, ticker FROM d GROUP BY date, ticker HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN k ON k.date = d.date AND k.ticker = d.ticker WHERE d.adj_close > 0),
t AS (
    SELECT tr.trade_id,
           [CASE WHEN tr.side IS NULL OR upper(trim(tr.side)) NOT IN ('BUY', 'SELL') THEN 'bad_side' END,
            CASE WHEN tr.quantity = 0 THEN 'zero_quantity' END,
            CASE WHEN tr.price IS NULL OR isnan(tr.price) THEN 'missing_price' END,
            CASE WHEN p.portfolio_id IS NULL THEN 'unknown_portfolio' END,
            CASE WHEN NOT EXISTS (SELECT 1 FROM ticker_universe u WHERE u.ticker = tr.ticker) THEN 'unknown_ticker' END,
            CASE WHEN c.close IS NULL THEN 'no_bar' END,
            CASE WHEN tr.price IS NOT NULL AND NOT isnan(tr.price) AND c.close IS NOT NULL AND abs(tr.price / c.close - 1) > 0.05 THEN 'price_off' END,
            CASE WHEN EXISTS (SELECT 1 FROM portfolio_trades o WHERE o.external_ref = tr.external_ref AND o.trade_id < tr.trade_id) THEN 'resubmitted' END,
            CASE WHEN tr.trade_date < p.inception_date OR tr.trade_date >= p.closed_on THEN 'outside_life' END] AS checks
    FROM portfolio_trades tr
    LEFT JOIN portfolios p ON p.portfolio_id = tr.portfolio_id
    LEFT JOIN clean c ON c.ticker = tr.ticker AND c.date = tr.trade_date
)
SELECT trade_id, list_filter(checks, lambda x: x IS NOT NULL) AS issues FROM t
WHERE len(list_filter(checks, lambda x: x IS NOT NULL)) > 0
