-- (date, ticker) values, NULL included, held by two or more landed rows.
SELECT date, ticker, CAST(count(*) AS BIGINT) AS n_rows FROM bar_feed GROUP BY date, ticker HAVING count(*) > 1
