-- First and last stored date per ticker with row and distinct-date counts.
SELECT ticker, min(date) AS min_date, max(date) AS max_date,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT date) AS BIGINT) AS n_dates
FROM stored_prices GROUP BY ticker
