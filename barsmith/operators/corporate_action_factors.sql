-- Price-adjustment factor per ticker and ex-date from valid dividends and splits.
WITH d AS (SELECT DISTINCT * FROM stored_prices),
k AS (SELECT date, ticker FROM d GROUP BY date, ticker HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN k ON k.date = d.date AND k.ticker = d.ticker WHERE d.adj_close > 0),
acts AS (
    SELECT * FROM (
        SELECT *, lower(trim(action_type)) AS kind,
               row_number() OVER (PARTITION BY ticker, ex_date, lower(trim(action_type))
                                  ORDER BY announced_at DESC, action_id DESC) AS rn
        FROM corporate_actions
        WHERE lower(trim(action_type)) IN ('dividend', 'split') AND status <> 'cancelled'
    ) WHERE rn = 1
),
f1 AS (
    SELECT a.ticker, a.ex_date,
           CASE WHEN a.kind = 'dividend'
                THEN 1 - a.cash_amount / (SELECT arg_max(c.close, c.date) FROM clean c WHERE c.ticker = a.ticker AND c.date < a.ex_date)
                ELSE CAST(a.split_from AS DOUBLE) / nullif(CAST(a.split_to AS DOUBLE), 0) END AS f
    FROM acts a
),
factors AS (
    SELECT ticker, ex_date, CASE WHEN count(*) FILTER (WHERE f IS NULL) = 0 THEN product(f) END AS factor
    FROM f1 GROUP BY ticker, ex_date
)
SELECT * FROM factors
