SELECT country_region, province_state, obs_date AS report_date, max(cumulative_confirmed) AS cumulative_confirmed
FROM location_daily
WHERE cumulative_confirmed IS NOT NULL
GROUP BY 1, 2, 3
