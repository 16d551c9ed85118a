-- Feed tickers missing the universe only by letter case or surrounding white space.
WITH ft AS (SELECT ticker, count(*) AS n_rows FROM bar_feed WHERE ticker IS NOT NULL GROUP BY ticker),
un AS (SELECT ticker, pos, upper(trim(ticker)) AS norm FROM ticker_universe)
SELECT ft.ticker AS feed_ticker,
       (SELECT u.ticker FROM un u WHERE u.norm = upper(trim(ft.ticker)) ORDER BY u.pos LIMIT 1) AS universe_ticker,
       CAST(ft.n_rows AS BIGINT) AS n_rows
FROM ft
WHERE NOT EXISTS (SELECT 1 FROM ticker_universe u WHERE u.ticker = ft.ticker)
  AND EXISTS (SELECT 1 FROM un u WHERE u.norm = upper(trim(ft.ticker)))
