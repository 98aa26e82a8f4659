WITH days AS (
    SELECT country_region, province_state, obs_date AS report_date, false AS is_added,
           max(cumulative_confirmed) AS confirmed, max(cumulative_deaths) AS deaths
    FROM location_daily
    GROUP BY 1, 2, 3
), calendar AS (
    SELECT country_region, province_state,
           unnest(generate_series(min(obs_date), (SELECT max(obs_date) FROM location_daily), INTERVAL 1 DAY))::DATE
               AS report_date
    FROM location_daily
    GROUP BY 1, 2
)
SELECT country_region, province_state, report_date,
       last_value(confirmed IGNORE NULLS) OVER w AS cumulative_confirmed,
       last_value(deaths IGNORE NULLS) OVER w AS cumulative_deaths,
       coalesce(is_added, true) AS is_added
FROM calendar LEFT JOIN days USING (country_region, province_state, report_date)
WINDOW w AS (PARTITION BY country_region, province_state ORDER BY report_date)
