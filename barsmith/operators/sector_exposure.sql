-- Month-end value and weights of each portfolio by the sector and industry in force.
WITH d AS (SELECT DISTINCT * FROM stored_prices),
k AS (SELECT date, ticker FROM d GROUP BY date, ticker HAVING count(*) = 1),
clean AS (SELECT d.* FROM d JOIN k ON k.date = d.date AND k.ticker = d.ticker WHERE d.adj_close > 0),
v AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY external_ref ORDER BY trade_id) AS rn,
               CASE WHEN upper(trim(side)) = 'BUY' THEN abs(quantity) ELSE -abs(quantity) END AS shares
        FROM portfolio_trades WHERE upper(trim(side)) IN ('BUY', 'SELL') AND quantity <> 0
    ) WHERE rn = 1
),
ends AS (
    SELECT p.portfolio_id, p.base_currency, max(m.date) AS date,
           lag(max(m.date)) OVER (PARTITION BY p.portfolio_id ORDER BY max(m.date)) AS before
    FROM portfolios p JOIN (SELECT DISTINCT date FROM clean) m
      ON m.date >= p.inception_date AND (p.closed_on IS NULL OR m.date < p.closed_on)
    GROUP BY p.portfolio_id, p.base_currency, date_trunc('month', m.date)
),
pos AS (
    SELECT e.portfolio_id, e.date, v.ticker, sum(v.shares) AS position
    FROM ends e JOIN v ON v.portfolio_id = e.portfolio_id AND v.trade_date <= e.date
    GROUP BY ALL HAVING sum(v.shares) <> 0
),
held AS (
    SELECT p.portfolio_id, p.date, p.ticker, p.position * c.close AS value
    FROM pos p ASOF JOIN clean c ON c.ticker = p.ticker AND c.date <= p.date
),
classes AS (
    SELECT * FROM ticker_sectors
    QUALIFY row_number() OVER (PARTITION BY ticker, valid_from ORDER BY record_id DESC) = 1
),
classed AS (
    SELECT h.*, coalesce(nullif(lower(trim(c.sector)), ''), 'unknown') AS sector,
           coalesce(nullif(lower(trim(c.industry)), ''), 'unknown') AS industry
    FROM held h ASOF LEFT JOIN classes c ON c.ticker = h.ticker AND c.valid_from <= h.date
),
totals AS (SELECT portfolio_id, date, sum(value) AS total FROM held GROUP BY ALL),
by_sector AS (SELECT portfolio_id, date, sector, sum(value) AS sector_value FROM classed GROUP BY ALL)
SELECT c.portfolio_id, c.date, c.sector, c.industry, sum(c.value) AS value,
       CASE WHEN any_value(t.total) > 0 THEN sum(c.value) / any_value(t.total) END AS weight,
       CASE WHEN any_value(t.total) > 0 THEN any_value(s.sector_value) / any_value(t.total) END AS sector_weight
FROM classed c
JOIN totals t ON t.portfolio_id = c.portfolio_id AND t.date = c.date
JOIN by_sector s ON s.portfolio_id = c.portfolio_id AND s.date = c.date AND s.sector = c.sector
GROUP BY c.portfolio_id, c.date, c.sector, c.industry
