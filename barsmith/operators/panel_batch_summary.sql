-- Per panel download: long rows, incomplete rows, kept rows and kept tickers.
WITH u AS (
    SELECT * FROM quote_panel
    UNPIVOT INCLUDE NULLS (val FOR col IN (COLUMNS('^(adj_close|close|high|low|open|volume)__.+$')))
),
s AS (
    SELECT fetch_id, date, split_part(col, '__', 1) AS field,
           upper(replace(split_part(col, '__', 2), '_', '.')) AS ticker, val
    FROM u
),
long AS (
    SELECT fetch_id, date, ticker,
           max(val) FILTER (WHERE field = 'open') AS open, max(val) FILTER (WHERE field = 'high') AS high,
           max(val) FILTER (WHERE field = 'low') AS low, max(val) FILTER (WHERE field = 'close') AS close,
           max(val) FILTER (WHERE field = 'adj_close') AS adj_close, max(val) FILTER (WHERE field = 'volume') AS volume
    FROM s GROUP BY fetch_id, date, ticker
),
flagged AS (
    SELECT *, (open IS NULL OR isnan(open) OR high IS NULL OR isnan(high) OR low IS NULL OR isnan(low)
               OR close IS NULL OR isnan(close) OR adj_close IS NULL OR isnan(adj_close)
               OR volume IS NULL OR isnan(volume)) AS incomplete
    FROM long
)
SELECT fetch_id, CAST(count(*) AS BIGINT) AS long_rows, CAST(count(*) FILTER (WHERE incomplete) AS BIGINT) AS incomplete_rows,
       CAST(count(*) FILTER (WHERE NOT incomplete) AS BIGINT) AS kept_rows,
       CAST(count(DISTINCT ticker) FILTER (WHERE NOT incomplete) AS BIGINT) AS kept_tickers
FROM flagged GROUP BY fetch_id
