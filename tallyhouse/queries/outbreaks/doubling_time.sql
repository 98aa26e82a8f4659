WITH totals AS {{series_day_totals}}
SELECT t.*, (report_date - min(report_date) OVER (PARTITION BY country_region, province_state))::INT AS days_since_100,
       (report_date - (
           SELECT max(e.report_date) FROM totals e
           WHERE e.country_region = t.country_region AND e.province_state = t.province_state
             AND e.report_date < t.report_date AND e.cumulative_confirmed <= t.cumulative_confirmed // 2
       ))::INT AS doubling_days
FROM totals t
WHERE cumulative_confirmed >= 100
