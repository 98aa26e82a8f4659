WITH weeks AS (
    SELECT country_region, date_trunc('week', obs_date)::DATE AS week_start, province_state, sum(new_confirmed) AS cases
    FROM location_daily
    GROUP BY 1, 2, 3
    HAVING cases > 0
)
SELECT country_region, week_start,
       row_number() OVER (PARTITION BY country_region, week_start ORDER BY cases DESC, province_state)::INT AS rank_no,
       province_state, cases AS new_confirmed,
       cases / sum(cases) OVER (PARTITION BY country_region, week_start) AS country_share
FROM weeks
QUALIFY rank_no <= 5
