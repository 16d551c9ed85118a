-- Feed rows of the load window in the typed bar schema (complete rows, prices to 6 decimals).
SELECT fetch_id, fetched_at, date, ticker,
       round_even(open * 1e6, 0) / 1e6 AS open, round_even(high * 1e6, 0) / 1e6 AS high,
       round_even(low * 1e6, 0) / 1e6 AS low, round_even(close * 1e6, 0) / 1e6 AS close,
       round_even(adj_close * 1e6, 0) / 1e6 AS adj_close, CAST(volume AS BIGINT) AS volume
FROM bar_feed
WHERE date >= DATE '2020-01-01' AND date < DATE '2027-01-01' AND ticker IS NOT NULL
  AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
  AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
  AND adj_close IS NOT NULL AND NOT isnan(adj_close) AND volume IS NOT NULL AND NOT isnan(volume)
