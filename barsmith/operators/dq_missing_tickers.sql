-- Universe tickers with no landed feed row (exact match).
SELECT DISTINCT ticker FROM ticker_universe u WHERE NOT EXISTS (SELECT 1 FROM bar_feed f WHERE f.ticker = u.ticker)
