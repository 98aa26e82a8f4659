SELECT report_date, country_region, new_confirmed_7day_avg
FROM {{country_daily}}
WHERE country_region IN (SELECT country_region FROM {{country_picker}} WHERE is_default)
