SELECT obs_date AS report_date, country_region, province_state, latitude, longitude,
       coalesce(cumulative_confirmed, 0) AS cumulative_confirmed, coalesce(cumulative_deaths, 0) AS cumulative_deaths,
       coalesce(new_confirmed, 0) AS new_confirmed, coalesce(new_deaths, 0) AS new_deaths, is_data_correction
FROM location_daily
