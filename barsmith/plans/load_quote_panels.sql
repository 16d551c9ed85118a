-- Panel-load report: downloads in (fetched_at, fetch_id) order, validated against every panel ticker;
-- downloads before the first failure append their unseen keys, the earliest download fixing a key.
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
),
flagged AS (
    SELECT *, (open IS NULL OR isnan(open) OR high IS NULL OR isnan(high) OR low IS NULL OR isnan(low)
               OR close IS NULL OR isnan(close) OR adj_close IS NULL OR isnan(adj_close)
               OR volume IS NULL OR isnan(volume)) AS incomplete
    FROM long
),
c AS (
    SELECT fetch_id, fetched_at, date, ticker,
           round_even(open * 1e6, 0) / 1e6 AS open, round_even(high * 1e6, 0) / 1e6 AS high,
           round_even(low * 1e6, 0) / 1e6 AS low, round_even(close * 1e6, 0) / 1e6 AS close,
           round_even(adj_close * 1e6, 0) / 1e6 AS adj_close, volume
    FROM flagged WHERE NOT incomplete
),
downloads AS (SELECT fetch_id, max(fetched_at) AS fetched_at FROM quote_panel GROUP BY fetch_id),
expected AS (SELECT DISTINCT d.fetch_id, s.ticker FROM downloads d JOIN (SELECT DISTINCT ticker FROM s) s ON true),
a AS (
    SELECT fetch_id, count(*) AS rows,
           count(*) FILTER (WHERE volume <> round(volume)) AS r0,
           count(*) FILTER (WHERE high < low) AS r7, count(*) FILTER (WHERE high < open) AS r8,
           count(*) FILTER (WHERE high < close) AS r9, count(*) FILTER (WHERE open < low) AS r10,
           count(*) FILTER (WHERE close < low) AS r11, count(*) FILTER (WHERE volume < 0) AS r13,
           count(*) FILTER (WHERE open <= 0) AS r14, count(*) FILTER (WHERE low <= 0) AS r15,
           count(*) FILTER (WHERE adj_close <= 0) AS r16
    FROM c GROUP BY fetch_id
),
dup AS (SELECT fetch_id, count(*) AS r6 FROM (SELECT fetch_id FROM c GROUP BY fetch_id, date, ticker HAVING count(*) > 1) GROUP BY fetch_id),
miss AS (
    SELECT e.fetch_id, count(*) AS r12 FROM expected e
    WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.fetch_id = e.fetch_id AND c.ticker = e.ticker) GROUP BY e.fetch_id
),
verdict AS (
    SELECT d.fetch_id, d.fetched_at, coalesce(a.rows, 0) AS rows,
           CASE WHEN a.r0 > 0 THEN 'volume_not_whole' WHEN dup.r6 > 0 THEN 'dq_duplicate_key'
                WHEN a.r7 > 0 THEN 'dq_high_below_low' WHEN a.r8 > 0 THEN 'dq_high_below_open'
                WHEN a.r9 > 0 THEN 'dq_high_below_close' WHEN a.r10 > 0 THEN 'dq_open_below_low'
                WHEN a.r11 > 0 THEN 'dq_close_below_low' WHEN miss.r12 > 0 THEN 'dq_missing_tickers'
                WHEN a.r13 > 0 THEN 'dq_negative_volume' WHEN a.r14 > 0 THEN 'dq_nonpositive_open'
                WHEN a.r15 > 0 THEN 'dq_nonpositive_low' WHEN a.r16 > 0 THEN 'dq_nonpositive_adj_close' END AS failed_rule
    FROM downloads d LEFT JOIN a ON a.fetch_id = d.fetch_id LEFT JOIN dup ON dup.fetch_id = d.fetch_id
    LEFT JOIN miss ON miss.fetch_id = d.fetch_id
),
cut AS (SELECT min((fetched_at, fetch_id)) AS cut FROM verdict WHERE failed_rule IS NOT NULL),
fresh AS (
    SELECT fetch_id, count(*) AS n FROM (
        SELECT c.*, row_number() OVER (PARTITION BY c.date, c.ticker ORDER BY c.fetched_at, c.fetch_id) AS rn
        FROM c, cut
        WHERE (cut.cut IS NULL OR (c.fetched_at, c.fetch_id) < cut.cut)
          AND NOT EXISTS (SELECT 1 FROM stored_prices s WHERE s.date = c.date AND s.ticker = c.ticker)
    ) WHERE rn = 1 GROUP BY fetch_id
)
SELECT v.fetch_id, v.fetched_at,
       CASE WHEN k.cut IS NULL OR (v.fetched_at, v.fetch_id) < k.cut THEN 'loaded'
            WHEN (v.fetched_at, v.fetch_id) = k.cut THEN 'failed' ELSE 'skipped' END AS status,
       CASE WHEN (v.fetched_at, v.fetch_id) = k.cut THEN v.failed_rule END AS failed_rule,
       CASE WHEN k.cut IS NULL OR (v.fetched_at, v.fetch_id) <= k.cut THEN CAST(v.rows AS BIGINT) END AS rows_clean,
       CASE WHEN k.cut IS NULL OR (v.fetched_at, v.fetch_id) < k.cut THEN CAST(coalesce(f.n, 0) AS BIGINT) END AS rows_new
FROM verdict v CROSS JOIN cut k LEFT JOIN fresh f ON f.fetch_id = v.fetch_id
