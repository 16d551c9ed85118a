-- Stored tickers absent from the universe (exact text).
SELECT ticker, CAST(count(*) AS BIGINT) AS n_rows, min(date) AS min_date, max(date) AS max_date
FROM stored_prices s
WHERE NOT EXISTS (SELECT 1 FROM ticker_universe u WHERE u.ticker = s.ticker)
GROUP BY ticker
