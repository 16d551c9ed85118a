-- Whole incremental run report: per start-date group, the first failing group's rule, rows extracted and appended.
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
uni AS (SELECT ticker, min(pos) AS pos FROM ticker_universe GROUP BY ticker),
smin AS (
    SELECT ticker, min(date) AS source_min_date FROM complete_rows
    WHERE date >= DATE '2020-01-01' AND date < DATE '2027-01-01' GROUP BY ticker
),
cov AS (SELECT ticker, min(date) AS stored_min_date, max(date) AS stored_max_date FROM stored_prices GROUP BY ticker),
plan AS (
    SELECT u.ticker, u.pos,
           CASE WHEN c.stored_max_date IS NULL THEN DATE '2020-01-01'
                WHEN s.source_min_date IS NULL THEN c.stored_max_date
                WHEN c.stored_min_date > s.source_min_date THEN DATE '2020-01-01'
                ELSE c.stored_max_date END AS start_date
    FROM uni u LEFT JOIN smin s ON s.ticker = u.ticker LEFT JOIN cov c ON c.ticker = u.ticker
),
groups AS (SELECT start_date, min(pos) AS first_pos, CAST(count(*) AS BIGINT) AS n_tickers FROM plan GROUP BY start_date),
batch AS (
    SELECT p.start_date, r.date, r.ticker,
           round_even(r.open * 1e6, 0) / 1e6 AS open, round_even(r.high * 1e6, 0) / 1e6 AS high,
           round_even(r.low * 1e6, 0) / 1e6 AS low, round_even(r.close * 1e6, 0) / 1e6 AS close,
           round_even(r.adj_close * 1e6, 0) / 1e6 AS adj_close, r.volume
    FROM complete_rows r JOIN plan p ON p.ticker = r.ticker
    WHERE r.date >= p.start_date AND r.date < DATE '2027-01-01'
),
a AS (
    SELECT start_date, count(*) AS rows,
           count(*) FILTER (WHERE volume <> round(volume)) AS r0,
           count(*) FILTER (WHERE high < low) AS r7, count(*) FILTER (WHERE high < open) AS r8,
           count(*) FILTER (WHERE high < close) AS r9, count(*) FILTER (WHERE open < low) AS r10,
           count(*) FILTER (WHERE close < low) AS r11, count(*) FILTER (WHERE volume < 0) AS r13,
           count(*) FILTER (WHERE open <= 0) AS r14, count(*) FILTER (WHERE low <= 0) AS r15,
           count(*) FILTER (WHERE adj_close <= 0) AS r16
    FROM batch GROUP BY start_date
),
dup AS (SELECT start_date, count(*) AS r6 FROM (SELECT start_date FROM batch GROUP BY start_date, date, ticker HAVING count(*) > 1) GROUP BY start_date),
miss AS (
    SELECT p.start_date, count(*) AS r12 FROM plan p
    WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.start_date = p.start_date AND b.ticker = p.ticker)
    GROUP BY p.start_date
),
verdict AS (
    SELECT g.start_date, g.first_pos, g.n_tickers, coalesce(a.rows, 0) AS rows,
           CASE WHEN a.r0 > 0 THEN 'volume_not_whole' WHEN dup.r6 > 0 THEN 'dq_duplicate_key'
                WHEN a.r7 > 0 THEN 'dq_high_below_low' WHEN a.r8 > 0 THEN 'dq_high_below_open'
                WHEN a.r9 > 0 THEN 'dq_high_below_close' WHEN a.r10 > 0 THEN 'dq_open_below_low'
                WHEN a.r11 > 0 THEN 'dq_close_below_low' WHEN miss.r12 > 0 THEN 'dq_missing_tickers'
                WHEN a.r13 > 0 THEN 'dq_negative_volume' WHEN a.r14 > 0 THEN 'dq_nonpositive_open'
                WHEN a.r15 > 0 THEN 'dq_nonpositive_low' WHEN a.r16 > 0 THEN 'dq_nonpositive_adj_close' END AS failed_rule
    FROM groups g LEFT JOIN a ON a.start_date = g.start_date LEFT JOIN dup ON dup.start_date = g.start_date
    LEFT JOIN miss ON miss.start_date = g.start_date
),
cut AS (SELECT min(first_pos) AS cut FROM verdict WHERE failed_rule IS NOT NULL),
fresh AS (
    SELECT b.start_date, count(*) AS n FROM batch b
    WHERE NOT EXISTS (SELECT 1 FROM stored_prices s WHERE s.date = b.date AND s.ticker = b.ticker)
    GROUP BY b.start_date
)
SELECT v.start_date, v.first_pos, v.n_tickers,
       CASE WHEN c.cut IS NULL OR v.first_pos < c.cut THEN 'loaded' WHEN v.first_pos = c.cut THEN 'failed' ELSE 'skipped' END AS status,
       CASE WHEN v.first_pos = c.cut THEN v.failed_rule END AS failed_rule,
       CASE WHEN c.cut IS NULL OR v.first_pos <= c.cut THEN CAST(v.rows AS BIGINT) END AS rows_extracted,
       CASE WHEN c.cut IS NULL OR v.first_pos < c.cut THEN CAST(coalesce(f.n, 0) AS BIGINT) END AS rows_new
FROM verdict v CROSS JOIN cut c LEFT JOIN fresh f ON f.start_date = v.start_date
