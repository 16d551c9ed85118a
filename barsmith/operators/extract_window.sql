-- Latest-version source bars of universe tickers from each ticker's start date to 2027-01-01.
WITH latest AS (
    SELECT DISTINCT fetch_id, fetched_at, date, ticker, adj_close, close, high, low, open, volume FROM (
        SELECT *, rank() OVER (PARTITION BY date, ticker ORDER BY fetched_at DESC, fetch_id DESC) AS rk
        FROM bar_feed
    ) WHERE rk = 1
),
complete AS (
    SELECT DISTINCT date, ticker FROM latest
    WHERE date IS NOT NULL AND ticker IS NOT NULL
      AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
      AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
      AND adj_close IS NOT NULL AND NOT isnan(adj_close) AND volume IS NOT NULL AND NOT isnan(volume)
),
uni AS (SELECT ticker, min(pos) AS pos FROM ticker_universe GROUP BY ticker),
smin AS (
    SELECT ticker, min(date) AS source_min_date FROM complete
    WHERE date >= DATE '2020-01-01' AND date < DATE '2027-01-01' GROUP BY ticker
),
cov AS (SELECT ticker, min(date) AS stored_min_date, max(date) AS stored_max_date FROM stored_prices GROUP BY ticker),
plan AS (
    SELECT u.ticker,
           CASE WHEN c.stored_max_date IS NULL THEN DATE '2020-01-01'
                WHEN s.source_min_date IS NULL THEN c.stored_max_date
                WHEN c.stored_min_date > s.source_min_date THEN DATE '2020-01-01'
                ELSE c.stored_max_date END AS start_date
    FROM uni u LEFT JOIN smin s ON s.ticker = u.ticker LEFT JOIN cov c ON c.ticker = u.ticker
)
SELECT l.* FROM latest l JOIN plan p ON p.ticker = l.ticker
WHERE l.date >= p.start_date AND l.date < DATE '2027-01-01'
