WITH runs AS (
    SELECT *, lead(cumulative_confirmed) OVER w - cumulative_confirmed AS change,
           row_number() OVER w
             - row_number() OVER (PARTITION BY country_region, province_state, cumulative_confirmed
                                  ORDER BY report_date)
             AS run
    FROM {{series_day_totals}}
    WINDOW w AS (PARTITION BY country_region, province_state ORDER BY report_date)
)
SELECT country_region, province_state, min(report_date) AS start_date, max(report_date) AS end_date,
       count(*)::INT AS dates_held, cumulative_confirmed AS held_total, last(change ORDER BY report_date) AS next_change
FROM runs
WHERE cumulative_confirmed > 0
GROUP BY country_region, province_state, cumulative_confirmed, run
HAVING count(*) >= 7
