WITH residents AS (
    SELECT country_region, province_state, max(population) AS people
    FROM populations WHERE population > 0 GROUP BY 1, 2
)
SELECT country_region, count(*) AS series_count, count(people) AS covered_series, sum(people)::BIGINT AS population,
       100000 * coalesce(sum(last_confirmed) FILTER (people > 0), 0) / sum(people) AS confirmed_per_100k,
       100000 * coalesce(sum(last_deaths) FILTER (people > 0), 0) / sum(people) AS deaths_per_100k
FROM {{delta_reconciliation}} LEFT JOIN residents USING (country_region, province_state)
GROUP BY 1
