SELECT country_region, province_state, date_trunc('month', report_date)::DATE AS month_start,
       count(*)::INT AS days_used,
       exp(regr_intercept(ln(1 + greatest(cases, 0)), day(report_date) - 1)) AS start_level,
       exp(regr_slope(ln(1 + greatest(cases, 0)), day(report_date) - 1)) AS daily_growth_factor
FROM {{series_day_counts}}
GROUP BY 1, 2, 3
HAVING count(*) >= 7
