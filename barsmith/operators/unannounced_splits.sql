-- Close-to-close jumps within 3% of a standard split factor with no valid split on that ticker and date.
WITH d AS (SELECT DISTINCT * FROM stored_prices),
k AS (SELECT date, ticker FROM d GROUP BY date, ticker HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN k ON k.date = d.date AND k.ticker = d.ticker WHERE d.adj_close > 0),
bars AS (SELECT ticker, date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close FROM clean),
factors AS (SELECT * FROM (VALUES (1.5), (2.0), (3.0), (4.0), (5.0), (10.0), (20.0), (1.0 / 2), (1.0 / 3), (1.0 / 4),
                                  (1.0 / 5), (1.0 / 10), (1.0 / 20)) t(f)),
splits AS (
    SELECT ticker, ex_date FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, ex_date, lower(trim(action_type))
                                     ORDER BY announced_at DESC, action_id DESC) AS rn
        FROM corporate_actions WHERE lower(trim(action_type)) = 'split' AND status <> 'cancelled'
    ) WHERE rn = 1
)
SELECT b.ticker, b.date, b.prev_close, b.close, b.prev_close / b.close AS implied_factor, f.f AS split_factor
FROM bars b JOIN factors f ON abs((b.prev_close / b.close) / f.f - 1) <= 0.03
WHERE b.prev_close IS NOT NULL AND b.close > 0
  AND NOT EXISTS (SELECT 1 FROM splits s WHERE s.ticker = b.ticker AND s.ex_date = b.date)
