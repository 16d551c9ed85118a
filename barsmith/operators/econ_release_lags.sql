-- Per series: observations, days from period start to first and latest release, revised observations.
WITH d AS (SELECT DISTINCT * FROM econ_observations),
o AS (
    SELECT series_id, obs_date, max(frequency) AS frequency,
           datediff('day', obs_date, min(vintage_date)) AS first_lag,
           datediff('day', obs_date, max(vintage_date)) AS last_lag,
           count(DISTINCT vintage_date) AS n_vintages
    FROM d GROUP BY series_id, obs_date
)
SELECT series_id, max(frequency) AS frequency, CAST(count(*) AS BIGINT) AS n_obs,
       min(first_lag) AS first_lag_min, quantile_cont(first_lag, 0.5) AS first_lag_median,
       max(first_lag) AS first_lag_max, max(last_lag) AS last_lag_max,
       CAST(count(*) FILTER (WHERE n_vintages > 1) AS BIGINT) AS n_revised
FROM o GROUP BY series_id
