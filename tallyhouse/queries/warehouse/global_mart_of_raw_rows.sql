-- The including statement defines raw_rows.
SELECT obs_date AS report_date,
       coalesce(sum(cumulative_confirmed), 0)::BIGINT AS global_cumulative_confirmed,
       coalesce(sum(cumulative_deaths), 0)::BIGINT AS global_cumulative_deaths,
       coalesce(sum(new_confirmed), 0) AS global_new_confirmed,
       coalesce(sum(new_deaths), 0) AS global_new_deaths,
       count(DISTINCT country_region) AS countries_reporting
FROM raw_rows
GROUP BY 1
