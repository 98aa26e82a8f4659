SELECT row_number() OVER (ORDER BY country_region, province_state, obs_date,
                                   cumulative_confirmed, cumulative_deaths) - 1 AS row_index,
       country_region, province_state, obs_date, cumulative_confirmed, cumulative_deaths
FROM location_daily
