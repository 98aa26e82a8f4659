WITH residents AS (
    SELECT country_region, province_state, max(population) AS population
    FROM populations WHERE population > 0 GROUP BY 1, 2
)
SELECT country_region, province_state, report_date, sum(cases) OVER w AS cases_7day,
       (count(*) OVER w)::INT AS days_reported, population, 100000 * cases_7day / population AS per_100k
FROM {{series_day_counts}} LEFT JOIN residents USING (country_region, province_state)
WINDOW w AS (PARTITION BY country_region, province_state ORDER BY report_date RANGE INTERVAL 6 DAYS PRECEDING)
