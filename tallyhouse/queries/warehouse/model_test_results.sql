WITH staged AS (
    SELECT 'location_daily' AS source_table, obs_date, country_region, true AS present FROM location_daily
    UNION ALL
    SELECT 'candidate_rows', obs_date, country_region, true FROM {{conform_schema}}
), results AS (
    SELECT source_table, unnest([
        ('staging', 'report_date', 'not_null', count(*) FILTER (present AND obs_date IS NULL)),
        ('staging', 'country_region', 'not_null', count(*) FILTER (present AND country_region IS NULL)),
        ('staging', 'cumulative_confirmed', 'not_null', 0),
        ('staging', 'cumulative_deaths', 'not_null', 0),
        ('country_daily', 'report_date', 'not_null',
            count(DISTINCT [country_region]) FILTER (present AND obs_date IS NULL)),
        ('country_daily', 'country_region', 'not_null',
            count(DISTINCT [obs_date]) FILTER (present AND country_region IS NULL)),
        ('country_daily', 'cumulative_confirmed', 'not_null', 0),
        ('global_daily', 'report_date', 'not_null', least(1, count(*) FILTER (present AND obs_date IS NULL))),
        ('global_daily', 'report_date', 'unique', 0)
    ]) AS result
    FROM (VALUES ('location_daily'), ('candidate_rows')) sources (source_table) LEFT JOIN staged USING (source_table)
    GROUP BY 1
)
SELECT source_table, result[1] AS model, result[2] AS column_name, result[3] AS test_name,
       result[4] AS failures, result[4] = 0 AS passed
FROM results
