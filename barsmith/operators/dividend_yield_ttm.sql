-- Trailing 365-day dividends over the close at each month's last clean date.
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
me AS (SELECT ticker, max(date) AS date FROM clean GROUP BY ticker, date_trunc('month', date))
SELECT me.ticker, me.date,
       coalesce((SELECT sum(a.cash_amount) FROM acts a WHERE a.ticker = me.ticker AND a.kind = 'dividend'
                  AND a.ex_date > me.date - INTERVAL 365 DAY AND a.ex_date <= me.date), 0.0) AS dividends,
       coalesce((SELECT sum(a.cash_amount) FROM acts a WHERE a.ticker = me.ticker AND a.kind = 'dividend'
                  AND a.ex_date > me.date - INTERVAL 365 DAY AND a.ex_date <= me.date), 0.0) / c.close AS yield
FROM me JOIN clean c ON c.ticker = me.ticker AND c.date = me.date
