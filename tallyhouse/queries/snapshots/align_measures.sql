WITH cells AS {{named_cells}},
c AS (SELECT * FROM cells WHERE dataset = 'confirmed'),
d AS (SELECT * FROM cells WHERE dataset = 'deaths')
SELECT coalesce(c.province_state, d.province_state) AS province_state,
       coalesce(c.country_region, d.country_region) AS country_region,
       coalesce(c.latitude, d.latitude) AS latitude,
       coalesce(c.longitude, d.longitude) AS longitude,
       coalesce(c.obs_date, d.obs_date) AS obs_date,
       c.cumulative_count AS cumulative_confirmed, d.cumulative_count AS cumulative_deaths,
       CASE WHEN c.dataset IS NULL THEN 'deaths' WHEN d.dataset IS NULL THEN 'confirmed' ELSE 'both' END AS found_in
FROM c FULL JOIN d
  ON c.province_state = d.province_state AND c.obs_date = d.obs_date
 AND c.country_region IS NOT DISTINCT FROM d.country_region
 AND c.latitude IS NOT DISTINCT FROM d.latitude AND c.longitude IS NOT DISTINCT FROM d.longitude
