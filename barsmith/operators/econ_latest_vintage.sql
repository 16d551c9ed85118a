-- Latest and first released value of each observation, vintages and revision.
WITH d AS (SELECT DISTINCT * FROM econ_observations)
SELECT series_id, obs_date,
       arg_max_null(value, vintage_date) AS value, arg_min_null(value, vintage_date) AS first_value,
       CAST(count(DISTINCT vintage_date) AS BIGINT) AS n_vintages,
       arg_max_null(value, vintage_date) - arg_min_null(value, vintage_date) AS revision
FROM d GROUP BY series_id, obs_date
