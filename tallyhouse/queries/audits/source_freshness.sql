WITH marked AS (
    SELECT *, max(obs_date) OVER () AS as_of,
           cumulative_confirmed IS NOT NULL OR cumulative_deaths IS NOT NULL AS is_report
    FROM location_daily
)
SELECT country_region, max(obs_date) FILTER (is_report) AS last_date, (max(as_of) - last_date)::INT AS days_behind,
       count(DISTINCT province_state) AS series_count,
       series_count - count(DISTINCT province_state) FILTER (is_report AND obs_date = as_of) AS stale_series
FROM marked
GROUP BY 1
