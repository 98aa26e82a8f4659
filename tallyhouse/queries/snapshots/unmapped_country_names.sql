WITH unknown AS (
    SELECT country_region, count(*) AS source_rows
    FROM {{clean_locations}}
    WHERE country_region IS NOT NULL AND country_region NOT IN (SELECT country_region FROM populations)
    GROUP BY 1
)
SELECT u.country_region, source_rows, min(p.country_region) AS suggestion
FROM unknown u LEFT JOIN populations p
  ON translate(u.country_region, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ *', 'abcdefghijklmnopqrstuvwxyz')
   = translate(p.country_region, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ *', 'abcdefghijklmnopqrstuvwxyz')
GROUP BY 1, 2
