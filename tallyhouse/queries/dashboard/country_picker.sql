SELECT country_region, row_number() OVER (ORDER BY country_region) AS list_position,
       if(bool_or(country_region = 'United States') OVER (),
          country_region IN ('United States', 'United Kingdom', 'France'), list_position <= 3) AS is_default
FROM (SELECT DISTINCT country_region FROM location_daily)
