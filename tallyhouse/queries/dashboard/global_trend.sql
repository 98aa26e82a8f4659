SELECT report_date, sum(new_confirmed) AS global_new_confirmed, sum(new_confirmed_7day_avg) AS smoothed_new_confirmed
FROM {{country_daily}}
GROUP BY 1
ORDER BY 1
