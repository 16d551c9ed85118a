-- Tickers listed more than once in the universe with all their positions.
SELECT ticker, min(pos) AS first_pos, CAST(count(*) AS BIGINT) AS n_entries, list_sort(list(pos)) AS positions
FROM ticker_universe GROUP BY ticker HAVING count(*) >= 2
