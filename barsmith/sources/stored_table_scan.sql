-- The stored bars in the typed bar schema.
SELECT date, ticker, open, high, low, close, adj_close, volume FROM stored_prices
