WITH failures AS (
    SELECT batch_id,
           count(*) FILTER (check_name = 'coerce') AS coerce_failures,
           count(*) FILTER (check_name = 'not_null') AS null_failures,
           count(*) FILTER (check_name = 'in_range') AS range_failures,
           count(*) FILTER (check_name = 'non_negative') AS negative_failures
    FROM {{offered_values}}
    GROUP BY 1
), sizes AS (
    SELECT batch_id, count(*) AS row_count, count(*) FILTER (cumulative_deaths <= cumulative_confirmed) AS good
    FROM {{conform_schema}}
    GROUP BY 1
)
SELECT batch_id, row_count, coerce_failures, null_failures, range_failures, negative_failures,
       good / row_count AS pass_rate,
       coerce_failures + null_failures + range_failures + negative_failures = 0
           AND 100 * good > 99 * row_count AS passed
FROM failures JOIN sizes USING (batch_id)
