WITH locations AS (
    SELECT 'confirmed' AS dataset, province_state, country_region, latitude, longitude FROM confirmed_wide
    UNION ALL
    SELECT 'deaths', province_state, country_region, latitude, longitude FROM deaths_wide
)
SELECT dataset, l.province_state AS raw_province, l.country_region AS raw_country,
       coalesce(l.province_state, 'Unspecified') AS province_state,
       coalesce(canonical_name, l.country_region) AS country_region, latitude, longitude
FROM locations l LEFT JOIN country_aliases ON l.country_region = raw_name
