WITH series AS (
    SELECT date_trunc('month', obs_date)::DATE AS month_start, country_region, province_state,
           sum(new_confirmed) AS cases, sum(new_deaths) AS deaths,
           last(cumulative_confirmed ORDER BY obs_date, cumulative_confirmed) FILTER (cumulative_confirmed IS NOT NULL)
               AS closing
    FROM location_daily
    GROUP BY 1, 2, 3
)
SELECT CASE grouping(country_region, province_state) WHEN 0 THEN 'province' WHEN 1 THEN 'country' ELSE 'world' END
           AS geo_level,
       month_start, country_region, province_state,
       coalesce(sum(cases), 0) AS new_confirmed, coalesce(sum(deaths), 0) AS new_deaths,
       coalesce(sum(closing), 0)::BIGINT AS closing_confirmed, count(*) AS series_count
FROM series
GROUP BY month_start, ROLLUP (country_region, province_state)
