-- Every download checked alone: cleaned, then the ordered rules against its own tickers.
WITH c AS (
    SELECT fetch_id, date, ticker,
           round_even(open * 1e6, 0) / 1e6 AS open, round_even(high * 1e6, 0) / 1e6 AS high,
           round_even(low * 1e6, 0) / 1e6 AS low, round_even(close * 1e6, 0) / 1e6 AS close,
           round_even(adj_close * 1e6, 0) / 1e6 AS adj_close, volume
    FROM bar_feed
    WHERE date IS NOT NULL AND ticker IS NOT NULL
      AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
      AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
      AND adj_close IS NOT NULL AND NOT isnan(adj_close) AND volume IS NOT NULL AND NOT isnan(volume)
),
a AS (
    SELECT fetch_id, count(*) AS clean_rows,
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
    SELECT e.fetch_id, count(*) AS r12
    FROM (SELECT DISTINCT fetch_id, ticker FROM bar_feed WHERE ticker IS NOT NULL) e
    WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.fetch_id = e.fetch_id AND c.ticker = e.ticker)
    GROUP BY e.fetch_id
),
m AS (SELECT fetch_id, max(fetched_at) AS fetched_at, count(*) AS rows FROM bar_feed GROUP BY fetch_id),
v AS (
    SELECT m.fetch_id, m.fetched_at, m.rows, coalesce(a.clean_rows, 0) AS clean_rows,
           CASE WHEN a.r0 > 0 THEN 'volume_not_whole' WHEN dup.r6 > 0 THEN 'dq_duplicate_key'
                WHEN a.r7 > 0 THEN 'dq_high_below_low' WHEN a.r8 > 0 THEN 'dq_high_below_open'
                WHEN a.r9 > 0 THEN 'dq_high_below_close' WHEN a.r10 > 0 THEN 'dq_open_below_low'
                WHEN a.r11 > 0 THEN 'dq_close_below_low' WHEN miss.r12 > 0 THEN 'dq_missing_tickers'
                WHEN a.r13 > 0 THEN 'dq_negative_volume' WHEN a.r14 > 0 THEN 'dq_nonpositive_open'
                WHEN a.r15 > 0 THEN 'dq_nonpositive_low' WHEN a.r16 > 0 THEN 'dq_nonpositive_adj_close' END AS failed_rule
    FROM m LEFT JOIN a ON a.fetch_id = m.fetch_id LEFT JOIN dup ON dup.fetch_id = m.fetch_id
    LEFT JOIN miss ON miss.fetch_id = m.fetch_id
)
SELECT fetch_id, fetched_at, CAST(rows AS BIGINT) AS rows, CAST(clean_rows AS BIGINT) AS clean_rows,
       CASE WHEN failed_rule IS NULL THEN 'passed' ELSE 'failed' END AS status, failed_rule
FROM v
