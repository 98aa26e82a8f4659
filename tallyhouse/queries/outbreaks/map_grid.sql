WITH placed AS (SELECT *, abs(latitude) + abs(longitude) > 0 AS is_placed FROM location_daily)
SELECT date_trunc('week', obs_date)::DATE AS week_start,
       CASE WHEN is_placed THEN floor(latitude)::INT END AS cell_lat,
       CASE WHEN is_placed THEN floor(longitude)::INT END AS cell_lon,
       coalesce(sum(new_confirmed), 0) AS new_confirmed, coalesce(sum(new_deaths), 0) AS new_deaths,
       count(DISTINCT (country_region, province_state)) AS series_count
FROM placed
GROUP BY 1, 2, 3
