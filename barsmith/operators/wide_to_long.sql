-- Quote panels in long layout: one row per panel row and ticker, all-missing rows kept.
WITH u AS (
    SELECT * FROM quote_panel
    UNPIVOT INCLUDE NULLS (val FOR col IN (COLUMNS('^(adj_close|close|high|low|open|volume)__.+$')))
),
s AS (
    SELECT fetch_id, fetched_at, date, split_part(col, '__', 1) AS field,
           upper(replace(split_part(col, '__', 2), '_', '.')) AS ticker, val
    FROM u
),
long AS (
    SELECT fetch_id, fetched_at, date, ticker,
           max(val) FILTER (WHERE field = 'open') AS open, max(val) FILTER (WHERE field = 'high') AS high,
           max(val) FILTER (WHERE field = 'low') AS low, max(val) FILTER (WHERE field = 'close') AS close,
           max(val) FILTER (WHERE field = 'adj_close') AS adj_close, max(val) FILTER (WHERE field = 'volume') AS volume
    FROM s GROUP BY fetch_id, fetched_at, date, ticker
)
SELECT fetch_id, fetched_at, date, ticker, adj_close, close, high, low, open, volume FROM long
