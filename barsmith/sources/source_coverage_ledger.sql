-- A full scan of the downloads read so far, for every run.
WITH runs AS (
    SELECT make_date(y::INT, 2, 1) AS run_date FROM range(2021, 2028) t(y)
), read AS (
    SELECT run_date, ticker, date, fetched_at, fetch_id,
        NOT (isnan(coalesce(open, 'nan')) OR isnan(coalesce(high, 'nan')) OR isnan(coalesce(low, 'nan')) OR isnan(coalesce(close, 'nan'))
             OR isnan(coalesce(adj_close, 'nan')) OR isnan(coalesce(volume, 'nan'))) AS complete
    FROM bar_feed JOIN runs ON fetched_at < run_date::TIMESTAMPTZ
    WHERE ticker IS NOT NULL AND date >= DATE '2020-01-01' AND date < DATE '2027-01-01'
), latest AS (
    SELECT * FROM read
    QUALIFY rank() OVER (PARTITION BY run_date, ticker, date ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT run_date, ticker, min(date) AS source_min_date, max(date) AS source_max_date, count(DISTINCT date) AS covered_days
FROM latest WHERE complete GROUP BY ALL
