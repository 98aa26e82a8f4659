SELECT country_region, province_state, obs_date AS report_date, coalesce(sum(new_confirmed), 0) AS cases
FROM location_daily
GROUP BY 1, 2, 3
