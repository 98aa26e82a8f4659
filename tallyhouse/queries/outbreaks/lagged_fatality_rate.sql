WITH mart AS {{country_daily}}
SELECT m.report_date, m.country_region, m.cumulative_deaths, e.cumulative_confirmed AS confirmed_14_days_before,
       CASE WHEN e.cumulative_confirmed > 0
            THEN ((200000 * m.cumulative_deaths::HUGEINT + e.cumulative_confirmed)
                  // (2 * e.cumulative_confirmed::HUGEINT))::DOUBLE / 1000 END AS lagged_rate_pct
FROM mart m LEFT JOIN mart e ON m.country_region = e.country_region AND e.report_date = m.report_date - 14
