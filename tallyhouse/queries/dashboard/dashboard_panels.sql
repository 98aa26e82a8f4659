WITH kpis AS {{latest_global_kpis}}, notes AS {{correction_notes}}, compared AS {{compare_countries}}
SELECT 'compare' AS panel, report_date, country_region, new_confirmed_7day_avg AS figure FROM compared
UNION ALL SELECT 'confirmed', as_of::DATE, NULL, global_confirmed FROM kpis
UNION ALL SELECT 'deaths', as_of::DATE, NULL, global_deaths FROM kpis
UNION ALL SELECT 'countries', as_of::DATE, NULL, countries_reporting FROM kpis
UNION ALL SELECT 'trend', report_date, NULL, global_new_confirmed FROM {{global_daily}}
UNION ALL SELECT 'fatality', report_date, country_region, case_fatality_rate_pct FROM {{latest_fatality_rate}}
          WHERE country_region IN (SELECT country_region FROM compared)
UNION ALL SELECT 'corrected_countries', NULL, NULL, max(corrected_countries) FROM notes
UNION ALL SELECT 'correction', report_date, country_region, NULL FROM notes WHERE list_position > 0
