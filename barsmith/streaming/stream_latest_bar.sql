-- Latest complete row per ticker: latest date, then fetched_at, fetch_id, close.
SELECT ticker, date, close, adj_close, volume, fetch_id, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC, fetched_at DESC, fetch_id DESC, close DESC,
                                 adj_close DESC, volume DESC) AS rn
    FROM bar_feed
    WHERE date IS NOT NULL AND ticker IS NOT NULL
      AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
      AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
      AND adj_close IS NOT NULL AND NOT isnan(adj_close) AND volume IS NOT NULL AND NOT isnan(volume)
) WHERE rn = 1
