SELECT report_date, country_region, if(p.new_confirmed IS NULL, 'added', 'changed') AS change_kind,
       CASE WHEN change_kind = 'changed' THEN concat_ws(',',
           if(r.case_fatality_rate_pct IS DISTINCT FROM p.case_fatality_rate_pct, 'case_fatality_rate_pct', NULL),
           if(r.cumulative_confirmed <> p.cumulative_confirmed, 'cumulative_confirmed', NULL),
           if(r.cumulative_deaths <> p.cumulative_deaths, 'cumulative_deaths', NULL),
           if(r.had_data_correction <> p.had_data_correction, 'had_data_correction', NULL),
           if(r.new_confirmed <> p.new_confirmed, 'new_confirmed', NULL),
           if(abs(r.new_confirmed_7day_avg - p.new_confirmed_7day_avg) > 1e-6, 'new_confirmed_7day_avg', NULL),
           if(r.new_deaths <> p.new_deaths, 'new_deaths', NULL)) END AS changed_columns,
       r.cumulative_confirmed - coalesce(p.cumulative_confirmed, 0) AS cumulative_confirmed_change,
       r.cumulative_deaths - coalesce(p.cumulative_deaths, 0) AS cumulative_deaths_change,
       r.new_confirmed - coalesce(p.new_confirmed, 0) AS new_confirmed_change,
       r.new_deaths - coalesce(p.new_deaths, 0) AS new_deaths_change,
       p.case_fatality_rate_pct AS published_rate_pct, r.case_fatality_rate_pct AS refreshed_rate_pct,
       p.new_confirmed_7day_avg AS published_7day_avg, r.new_confirmed_7day_avg AS refreshed_7day_avg
FROM {{incremental_country_mart}} r LEFT JOIN {{country_daily}} p USING (report_date, country_region)
WHERE changed_columns IS DISTINCT FROM ''
