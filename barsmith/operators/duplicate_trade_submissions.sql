-- Broker references booked more than once, their trade ids and whether the copies agree.
SELECT external_ref, CAST(count(*) AS BIGINT) AS n, list_sort(list(trade_id)) AS trade_ids,
       count(DISTINCT (portfolio_id, ticker, trade_date, executed_at, side, quantity, price, fees, currency)) = 1
       AS same_content
FROM portfolio_trades GROUP BY external_ref HAVING count(*) >= 2
