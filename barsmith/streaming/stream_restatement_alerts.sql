-- Keys whose complete rows carry two or more distinct rounded adjusted closes, first and latest delivered.
WITH c AS (
    SELECT date, ticker, fetched_at, fetch_id, round_even(adj_close * 1e6, 0) / 1e6 AS adj FROM bar_feed
    WHERE date IS NOT NULL AND ticker IS NOT NULL
      AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
      AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
      AND adj_close IS NOT NULL AND NOT isnan(adj_close) AND volume IS NOT NULL AND NOT isnan(volume)
)
SELECT date, ticker, CAST(count(DISTINCT adj) AS BIGINT) AS n_versions,
       arg_min(adj, (fetched_at, fetch_id, -adj)) AS first_adj_close,
       arg_max(adj, (fetched_at, fetch_id, adj)) AS latest_adj_close
FROM c GROUP BY date, ticker HAVING count(DISTINCT adj) >= 2
