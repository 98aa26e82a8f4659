WITH fields AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS field_no, unnest(fields) AS label
    FROM {{snapshot_lines}}
    WHERE line_no = 1
), dated AS (
    SELECT *, CASE WHEN label SIMILAR TO '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}'
                   THEN try_strptime(label, '%m/%d/%y')::DATE END AS obs_date
    FROM fields
    WHERE field_no > 4
)
SELECT *, obs_date IS NOT NULL AND field_no > min(field_no) OVER (PARTITION BY file_id, obs_date) AS is_repeat
FROM dated
