SELECT country_region, province_state, report_date, cases AS new_confirmed, median(cases) OVER w AS baseline
FROM {{series_day_counts}}
WINDOW w AS (PARTITION BY country_region, province_state ORDER BY report_date
             RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY count(*) OVER w >= 7 AND cases >= 50 AND cases > 5 * baseline
