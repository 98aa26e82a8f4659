SELECT cells.* REPLACE (coalesce(province_state, 'Unspecified') AS province_state,
                        coalesce(canonical_name, country_region) AS country_region)
FROM {{csv_snapshot_scan}} cells LEFT JOIN country_aliases ON country_region = raw_name
