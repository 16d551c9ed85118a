-- Trailing 63-bar average traded value per ticker and date, flagged below 1,000,000.
WITH d AS (SELECT DISTINCT * FROM stored_prices),
k AS (SELECT date, ticker FROM d GROUP BY date, ticker HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN k ON k.date = d.date AND k.ticker = d.ticker WHERE d.adj_close > 0),
w AS (
    SELECT ticker, date,
           CASE WHEN count(*) OVER win = 63 THEN avg(close * volume) OVER win END AS avg_value_63
    FROM clean WINDOW win AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW)
)
SELECT ticker, date, avg_value_63, avg_value_63 < 1000000 AS illiquid FROM w
