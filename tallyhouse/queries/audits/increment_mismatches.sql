WITH days AS (
    SELECT country_region, province_state, obs_date AS report_date,
           max(cumulative_confirmed) AS cumulative_confirmed, coalesce(sum(new_confirmed), 0) AS new_confirmed,
           count(cumulative_confirmed) < count(*) AS has_null
    FROM location_daily
    GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (has_null),
       new_confirmed - coalesce(cumulative_confirmed - coalesce(lag(cumulative_confirmed IGNORE NULLS) OVER w, 0), 0)
           AS excess,
       coalesce(new_confirmed = cumulative_confirmed AND (has_null OR lag(has_null) OVER w), false) AS is_recount
FROM days
WINDOW w AS (PARTITION BY country_region, province_state ORDER BY report_date)
QUALIFY excess <> 0
