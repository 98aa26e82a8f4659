WITH RECURSIVE aged AS (
    SELECT *, max(obs_date) OVER () - obs_date AS age FROM location_daily
), rising AS (
    SELECT country_region, province_state, row_number() OVER (ORDER BY country_region, province_state) AS id,
           sum(new_confirmed) FILTER (age < 14) AS recent,
           first([radians(latitude), radians(longitude)] ORDER BY age, latitude, longitude)
               FILTER (abs(latitude) + abs(longitude) > 0) AS spot
    FROM aged
    GROUP BY 1, 2
    HAVING recent > greatest(0, sum(new_confirmed) FILTER (age BETWEEN 14 AND 27)) AND spot IS NOT NULL
), links AS (
    SELECT a.id AS a, b.id AS b
    FROM rising a JOIN rising b
      ON pow(sin((a.spot[1] - b.spot[1]) / 2), 2)
       + cos(a.spot[1]) * cos(b.spot[1]) * pow(sin((a.spot[2] - b.spot[2]) / 2), 2) <= pow(sin(15 / 6371 / 2), 2)
), reached AS (
    SELECT a, b FROM links
    UNION
    SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a
)
SELECT own.country_region, own.province_state,
       arg_min(other.country_region, other.id) AS cluster_country,
       arg_min(other.province_state, other.id) AS cluster_province,
       count(*) AS cluster_size, sum(other.recent) AS cluster_cases
FROM reached JOIN rising own ON own.id = a JOIN rising other ON other.id = b
GROUP BY 1, 2
