-- (date, ticker) keys held by two or more stored rows, with the number of distinct versions.
SELECT date, ticker, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (open, high, low, close, adj_close, volume)) AS BIGINT) AS n_versions
FROM stored_prices GROUP BY date, ticker HAVING count(*) >= 2
