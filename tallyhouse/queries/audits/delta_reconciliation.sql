SELECT country_region, province_state,
       last(cumulative_confirmed ORDER BY obs_date, cumulative_confirmed) FILTER (cumulative_confirmed IS NOT NULL)
           AS last_confirmed,
       coalesce(sum(new_confirmed), 0) - coalesce(last_confirmed, 0) AS confirmed_excess,
       last(cumulative_deaths ORDER BY obs_date, cumulative_deaths) FILTER (cumulative_deaths IS NOT NULL)
           AS last_deaths,
       coalesce(sum(new_deaths), 0) - coalesce(last_deaths, 0) AS deaths_excess,
       confirmed_excess = 0 AND deaths_excess = 0 AS balanced
FROM location_daily
GROUP BY 1, 2
