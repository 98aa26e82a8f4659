WITH loaded AS (
    SELECT country_region, province_state, obs_date, true AS was_loaded,
           max(cumulative_confirmed) AS old_confirmed, max(cumulative_deaths) AS old_deaths
    FROM location_daily
    GROUP BY 1, 2, 3
), cells AS {{current_cells}},
merged AS (
    SELECT country_region, province_state, obs_date, was_loaded, old_confirmed, old_deaths,
           if(c.report_id IS NULL, old_confirmed, c.cumulative_count) AS cumulative_confirmed,
           if(d.report_id IS NULL, old_deaths, d.cumulative_count) AS cumulative_deaths
    FROM loaded
    FULL JOIN (SELECT * FROM cells WHERE dataset = 'confirmed') c USING (country_region, province_state, obs_date)
    FULL JOIN (SELECT * FROM cells WHERE dataset = 'deaths') d USING (country_region, province_state, obs_date)
)
SELECT country_region, province_state, obs_date, cumulative_confirmed, cumulative_deaths,
       (cumulative_confirmed - coalesce(lag(cumulative_confirmed) OVER w, 0))::DOUBLE AS new_confirmed,
       (cumulative_deaths - coalesce(lag(cumulative_deaths) OVER w, 0))::DOUBLE AS new_deaths,
       coalesce(new_confirmed < 0 OR new_deaths < 0, false) AS is_data_correction,
       CASE WHEN was_loaded IS NULL THEN 'inserted'
            WHEN cumulative_confirmed IS DISTINCT FROM old_confirmed OR cumulative_deaths IS DISTINCT FROM old_deaths
            THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM merged
WINDOW w AS (PARTITION BY country_region, province_state ORDER BY obs_date)
