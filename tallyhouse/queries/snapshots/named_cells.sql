SELECT dataset, coalesce(province_state, 'Unspecified') AS province_state,
       coalesce(canonical_name, country_region) AS country_region, latitude, longitude, obs_date, cumulative_count
FROM {{wide_to_long}} LEFT JOIN country_aliases ON country_region = raw_name
