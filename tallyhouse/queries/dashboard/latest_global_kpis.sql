SELECT strftime(report_date, '%Y-%m-%d') AS as_of, global_cumulative_confirmed AS global_confirmed,
       global_cumulative_deaths AS global_deaths, countries_reporting
FROM {{global_daily}}
ORDER BY report_date DESC
LIMIT 1
