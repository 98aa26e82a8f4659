WITH corrected AS (SELECT DISTINCT obs_date AS report_date, country_region FROM location_daily WHERE is_data_correction)
SELECT row_number() OVER (ORDER BY report_date, country_region)::INT AS list_position, report_date, country_region,
       (SELECT count(DISTINCT country_region) FROM corrected) AS corrected_countries
FROM corrected
QUALIFY list_position <= 20
UNION ALL
SELECT 0, NULL, NULL, 0 WHERE NOT EXISTS (SELECT 1 FROM corrected)
