WITH calendar AS (
    SELECT country_region, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM location_daily
    GROUP BY 1
), days AS (
    SELECT country_region, obs_date, coalesce(sum(new_confirmed), 0) AS cases,
           sum(cases) OVER (PARTITION BY country_region ORDER BY obs_date ROWS 6 PRECEDING) AS level
    FROM calendar LEFT JOIN location_daily USING (country_region, obs_date)
    GROUP BY 1, 2
), marked AS (
    SELECT *, level > 0 AND level > avg(level) OVER (PARTITION BY country_region) AS is_high FROM days
), runs AS (
    SELECT *, count(*) FILTER (NOT is_high) OVER (PARTITION BY country_region ORDER BY obs_date) AS run FROM marked
)
SELECT country_region, min(obs_date) AS start_date, max(obs_date) AS end_date,
       first(obs_date ORDER BY level DESC, obs_date) AS peak_date, max(level) AS peak_level, sum(cases) AS wave_cases
FROM runs
WHERE is_high
GROUP BY country_region, run
HAVING count(*) >= 14
