WITH cases AS (
    SELECT batch_id, row_id, column_name, check_name, given AS failure_text
    FROM {{offered_values}} WHERE check_name IS NOT NULL
    UNION ALL
    SELECT batch_id, NULL, NULL, 'deaths_within_confirmed', NULL FROM {{gate_verdicts}} WHERE pass_rate <= 0.99
)
SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY row_id NULLS FIRST, column_name)::INT AS case_no,
       row_id, column_name, check_name, failure_text, count(*) OVER (PARTITION BY batch_id) AS total_cases
FROM cases
QUALIFY case_no <= 20
