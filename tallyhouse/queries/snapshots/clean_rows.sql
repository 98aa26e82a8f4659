WITH changes AS (
    SELECT *,
           (cumulative_confirmed - coalesce(lag(cumulative_confirmed) OVER w, 0))::DOUBLE AS new_confirmed,
           (cumulative_deaths - coalesce(lag(cumulative_deaths) OVER w, 0))::DOUBLE AS new_deaths
    FROM {{align_measures}}
    WINDOW w AS (PARTITION BY country_region, province_state
                 ORDER BY obs_date, latitude, longitude, cumulative_confirmed, cumulative_deaths)
)
SELECT province_state, country_region, latitude, longitude, cumulative_confirmed, obs_date, cumulative_deaths,
       new_confirmed, coalesce(new_confirmed < 0 OR new_deaths < 0, false) AS is_data_correction, new_deaths
FROM changes
