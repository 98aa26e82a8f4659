WITH offered AS (
    SELECT row_id, c.batch_id, target_id, c.* EXCLUDE (row_id, batch_id, failed_columns)
    FROM {{conform_schema}} c JOIN candidate_rows USING (row_id)
), passing AS (
    SELECT target_id, o.batch_id
    FROM offered o LEFT JOIN {{quarantine_bad_rows}} USING (row_id)
    GROUP BY 1, 2
    HAVING count(reasons) = 0 AND 100 * count(*) FILTER (cumulative_deaths <= cumulative_confirmed) > 99 * count(*)
)
SELECT * FROM offered
SEMI JOIN (SELECT target_id, max(batch_id) AS batch_id FROM passing GROUP BY 1) USING (target_id, batch_id)
