-- Distinct stored rows with their calendar year.
SELECT DISTINCT date, ticker, open, high, low, close, adj_close, volume, CAST(year(date) AS INTEGER) AS year
FROM stored_prices
