WITH weeks AS (
    SELECT country_region, date_trunc('week', obs_date)::DATE AS week_start,
           count(DISTINCT obs_date)::INT AS days_reported,
           coalesce(sum(new_confirmed), 0) AS new_confirmed, coalesce(sum(new_deaths), 0) AS new_deaths
    FROM location_daily
    GROUP BY 1, 2
)
SELECT w.*, CASE WHEN b.new_confirmed > 0 THEN w.new_confirmed / b.new_confirmed END AS growth_ratio,
       rank() OVER (PARTITION BY w.week_start ORDER BY w.new_confirmed DESC) AS week_rank
FROM weeks w LEFT JOIN weeks b ON w.country_region = b.country_region AND b.week_start = w.week_start - 7
