SELECT country_region, province_state, obs_date, count(*) AS row_count,
       count(DISTINCT location_daily) AS distinct_rows, count(DISTINCT [latitude, longitude]) AS coordinate_pairs
FROM location_daily
GROUP BY 1, 2, 3
HAVING count(*) > 1
