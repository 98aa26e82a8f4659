SELECT country_region, date_trunc('month', obs_date)::DATE AS month_start,
       count(*) FILTER (is_data_correction) AS flagged_rows,
       count(DISTINCT province_state) FILTER (is_data_correction) AS flagged_series,
       coalesce(sum(new_confirmed) FILTER (new_confirmed > 0), 0) AS confirmed_added,
       coalesce(sum(-new_confirmed) FILTER (new_confirmed < 0), 0) AS confirmed_removed,
       coalesce(sum(-new_deaths) FILTER (new_deaths < 0), 0) AS deaths_removed
FROM location_daily
GROUP BY 1, 2
