-- Landed feed rows breaking rule dq_close_below_low (NaN counted as missing).
SELECT fetch_id, fetched_at, date, ticker, adj_close, close, high, low, open, volume FROM (
    SELECT *, CASE WHEN isnan(open) THEN NULL ELSE open END AS o, CASE WHEN isnan(high) THEN NULL ELSE high END AS h,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS l, CASE WHEN isnan(close) THEN NULL ELSE close END AS c,
           CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS a,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS v
    FROM bar_feed
) WHERE coalesce(c < l, false)
