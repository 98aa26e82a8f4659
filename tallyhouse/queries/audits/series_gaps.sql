SELECT country_region, province_state,
       lag(report_date) OVER (PARTITION BY country_region, province_state ORDER BY report_date) + 1 AS gap_start,
       report_date - 1 AS gap_end, (report_date - gap_start)::INT AS missing_days
FROM {{series_day_totals}}
QUALIFY missing_days > 0
