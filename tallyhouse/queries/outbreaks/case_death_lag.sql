WITH mart AS {{country_daily}},
lags AS (SELECT country_region, report_date, new_confirmed AS cases, unnest(range(29))::INT AS lag_days FROM mart),
pairs AS (
    SELECT l.country_region, lag_days, if(d.new_deaths IS NULL, NULL, cases) AS cases, d.new_deaths AS deaths
    FROM lags l LEFT JOIN mart d ON l.country_region = d.country_region AND d.report_date = l.report_date + lag_days
)
SELECT country_region, lag_days, count(deaths) AS pair_count,
       CASE WHEN count(deaths) >= 3 AND min(cases) < max(cases) AND min(deaths) < max(deaths)
            THEN round(corr(cases, deaths), 9) END AS correlation
FROM pairs
GROUP BY 1, 2
