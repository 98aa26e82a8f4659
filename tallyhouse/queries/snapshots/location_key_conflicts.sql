SELECT country_region, province_state,
       count(*) FILTER (dataset = 'confirmed') AS confirmed_rows,
       count(*) FILTER (dataset = 'deaths') AS deaths_rows,
       count(DISTINCT [raw_province, raw_country]) AS spellings,
       count(DISTINCT [latitude, longitude]) AS coordinate_pairs
FROM {{clean_locations}}
GROUP BY 1, 2
HAVING confirmed_rows <> 1 OR deaths_rows <> 1 OR spellings <> 1 OR coordinate_pairs <> 1
