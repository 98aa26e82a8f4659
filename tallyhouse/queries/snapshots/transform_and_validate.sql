WITH clean AS {{clean_rows}}
SELECT * FROM clean
WHERE NOT EXISTS (
        SELECT 1 FROM clean
        WHERE country_region IS NULL OR cumulative_confirmed < 0 OR cumulative_deaths < 0
           OR abs(latitude) > 90 OR abs(longitude) > 180)
  AND (SELECT 100 * count(*) FILTER (cumulative_deaths <= cumulative_confirmed) > 99 * count(*) FROM clean)
