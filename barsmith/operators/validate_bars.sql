-- Violations per ordered rule over the raw feed, NaN as missing, and the first failing rule.
WITH b AS (
    SELECT date, ticker,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
           CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
           CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume
    FROM bar_feed
),
counts AS (
    SELECT 1 AS rule_order, 'dq_null_ticker' AS rule, count(*) FILTER (WHERE ticker IS NULL) AS violations FROM b
    UNION ALL SELECT 2, 'dq_null_date', count(*) FILTER (WHERE date IS NULL) FROM b
    UNION ALL SELECT 3, 'dq_null_close', count(*) FILTER (WHERE close IS NULL) FROM b
    UNION ALL SELECT 4, 'dq_null_adj_close', count(*) FILTER (WHERE adj_close IS NULL) FROM b
    UNION ALL SELECT 5, 'dq_null_volume', count(*) FILTER (WHERE volume IS NULL) FROM b
    UNION ALL SELECT 6, 'dq_duplicate_key', (SELECT count(*) FROM (SELECT date, ticker FROM b GROUP BY date, ticker HAVING count(*) > 1))
    UNION ALL SELECT 7, 'dq_high_below_low', count(*) FILTER (WHERE high < low) FROM b
    UNION ALL SELECT 8, 'dq_high_below_open', count(*) FILTER (WHERE high < open) FROM b
    UNION ALL SELECT 9, 'dq_high_below_close', count(*) FILTER (WHERE high < close) FROM b
    UNION ALL SELECT 10, 'dq_open_below_low', count(*) FILTER (WHERE open < low) FROM b
    UNION ALL SELECT 11, 'dq_close_below_low', count(*) FILTER (WHERE close < low) FROM b
    UNION ALL SELECT 12, 'dq_missing_tickers', (SELECT count(*) FROM (SELECT DISTINCT ticker FROM ticker_universe) u
                                               WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.ticker = u.ticker))
    UNION ALL SELECT 13, 'dq_negative_volume', count(*) FILTER (WHERE volume < 0) FROM b
    UNION ALL SELECT 14, 'dq_nonpositive_open', count(*) FILTER (WHERE open <= 0) FROM b
    UNION ALL SELECT 15, 'dq_nonpositive_low', count(*) FILTER (WHERE low <= 0) FROM b
    UNION ALL SELECT 16, 'dq_nonpositive_adj_close', count(*) FILTER (WHERE adj_close <= 0) FROM b
)
SELECT CAST(rule_order AS INTEGER) AS rule_order, rule, CAST(violations AS BIGINT) AS violations,
       coalesce(rule_order = (SELECT min(rule_order) FROM counts WHERE violations > 0), false) AS first_failure
FROM counts
