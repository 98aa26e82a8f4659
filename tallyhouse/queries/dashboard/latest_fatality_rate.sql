SELECT country_region, report_date, cumulative_confirmed, cumulative_deaths, case_fatality_rate_pct
FROM {{country_daily}}
QUALIFY report_date = max(report_date) OVER (PARTITION BY country_region)
