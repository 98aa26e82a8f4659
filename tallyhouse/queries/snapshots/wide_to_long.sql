WITH cells AS (
    SELECT 'confirmed' AS dataset, * FROM confirmed_wide
    UNPIVOT INCLUDE NULLS (cumulative_count FOR label IN (COLUMNS('^d_')))
    UNION ALL BY NAME
    SELECT 'deaths' AS dataset, * FROM deaths_wide
    UNPIVOT INCLUDE NULLS (cumulative_count FOR label IN (COLUMNS('^d_')))
)
SELECT dataset, province_state, country_region, latitude, longitude,
       strptime(label, 'd_%m_%d_%y')::DATE AS obs_date, cumulative_count
FROM cells
