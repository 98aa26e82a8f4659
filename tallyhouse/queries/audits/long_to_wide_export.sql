WITH grid AS (
    SELECT *, unnest((SELECT list(DISTINCT obs_date) FROM location_daily)) AS obs_date
    FROM (SELECT DISTINCT country_region, province_state FROM location_daily)
), cells AS (
    SELECT country_region, province_state, obs_date, unnest(['confirmed', 'deaths']) AS dataset,
           unnest([max(cumulative_confirmed), max(cumulative_deaths)]) AS cell
    FROM grid LEFT JOIN location_daily USING (country_region, province_state, obs_date)
    GROUP BY 1, 2, 3
)
SELECT dataset, country_region, province_state,
       string_agg(coalesce(cell::VARCHAR, ''), ',' ORDER BY obs_date) AS cells, count(cell)::INT AS filled_cells
FROM cells
GROUP BY 1, 2, 3
