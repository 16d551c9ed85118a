-- One row per raw feed row and row-level rule it breaks (rule 6: key repeated within its download).
WITH f AS (
    SELECT fetch_id, date, ticker, open, high, low, close, adj_close, volume,
           CASE WHEN isnan(open) THEN NULL ELSE open END AS o, CASE WHEN isnan(high) THEN NULL ELSE high END AS h,
           CASE WHEN isnan(low) THEN NULL ELSE low END AS l, CASE WHEN isnan(close) THEN NULL ELSE close END AS c,
           CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS a,
           CASE WHEN isnan(volume) THEN NULL ELSE volume END AS v,
           count(*) OVER (PARTITION BY fetch_id, date, ticker) AS n_key
    FROM bar_feed
),
rules AS (
    SELECT * FROM (VALUES (1, 'dq_null_ticker'), (2, 'dq_null_date'), (3, 'dq_null_close'), (4, 'dq_null_adj_close'),
        (5, 'dq_null_volume'), (6, 'dq_duplicate_key'), (7, 'dq_high_below_low'), (8, 'dq_high_below_open'),
        (9, 'dq_high_below_close'), (10, 'dq_open_below_low'), (11, 'dq_close_below_low'), (13, 'dq_negative_volume'),
        (14, 'dq_nonpositive_open'), (15, 'dq_nonpositive_low'), (16, 'dq_nonpositive_adj_close')) t(rule_order, rule)
)
SELECT CAST(r.rule_order AS INTEGER) AS rule_order, r.rule, f.fetch_id, f.date, f.ticker,
       f.open, f.high, f.low, f.close, f.adj_close, f.volume
FROM f JOIN rules r ON coalesce(CASE r.rule_order
    WHEN 1 THEN f.ticker IS NULL WHEN 2 THEN f.date IS NULL WHEN 3 THEN f.c IS NULL WHEN 4 THEN f.a IS NULL
    WHEN 5 THEN f.v IS NULL WHEN 6 THEN f.n_key > 1 WHEN 7 THEN f.h < f.l WHEN 8 THEN f.h < f.o
    WHEN 9 THEN f.h < f.c WHEN 10 THEN f.o < f.l WHEN 11 THEN f.c < f.l WHEN 13 THEN f.v < 0
    WHEN 14 THEN f.o <= 0 WHEN 15 THEN f.l <= 0 WHEN 16 THEN f.a <= 0 END, false)
