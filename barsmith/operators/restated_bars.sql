-- Distinct stored rows whose single complete source version (rounded) differs, with the changed fields.
WITH latest AS (
    SELECT DISTINCT fetch_id, fetched_at, date, ticker, adj_close, close, high, low, open, volume FROM (
        SELECT *, rank() OVER (PARTITION BY date, ticker ORDER BY fetched_at DESC, fetch_id DESC) AS rk
        FROM bar_feed
    ) WHERE rk = 1
),
complete_rows AS (
    SELECT * FROM latest
    WHERE date IS NOT NULL AND ticker IS NOT NULL
      AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
      AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
      AND adj_close IS NOT NULL AND NOT isnan(adj_close) AND volume IS NOT NULL AND NOT isnan(volume)
),
src AS (
    SELECT DISTINCT date, ticker, round_even(open * 1e6, 0) / 1e6 AS open, round_even(high * 1e6, 0) / 1e6 AS high,
           round_even(low * 1e6, 0) / 1e6 AS low, round_even(close * 1e6, 0) / 1e6 AS close,
           round_even(adj_close * 1e6, 0) / 1e6 AS adj_close, volume
    FROM complete_rows
),
single AS (SELECT * FROM src WHERE (date, ticker) IN (SELECT (date, ticker) FROM src GROUP BY date, ticker HAVING count(*) = 1)),
j AS (
    SELECT s.date, s.ticker, s.adj_close AS stored_adj_close, r.adj_close AS source_adj_close,
           [CASE WHEN s.open <> r.open THEN 'open' END, CASE WHEN s.high <> r.high THEN 'high' END,
            CASE WHEN s.low <> r.low THEN 'low' END, CASE WHEN s.close <> r.close THEN 'close' END,
            CASE WHEN s.adj_close <> r.adj_close THEN 'adj_close' END,
            CASE WHEN CAST(s.volume AS DOUBLE) <> r.volume THEN 'volume' END] AS c
    FROM (SELECT DISTINCT * FROM stored_prices) s JOIN single r ON r.date = s.date AND r.ticker = s.ticker
)
SELECT date, ticker, list_filter(c, lambda x: x IS NOT NULL) AS changed, stored_adj_close, source_adj_close
FROM j WHERE len(list_filter(c, lambda x: x IS NOT NULL)) > 0
