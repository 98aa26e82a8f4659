WITH headers AS (
    SELECT file_id, fields[:4] AS lead_fields FROM {{snapshot_lines}} WHERE line_no = 1
), labels AS (
    SELECT file_id, bool_or(obs_date IS NULL) AS has_bad_date FROM {{date_header_check}} GROUP BY 1
)
SELECT file_id, feed_id, dataset,
       CASE WHEN lead_fields IS DISTINCT FROM ['Province/State', 'Country/Region', 'Lat', 'Long'] THEN 'wrong_header'
            WHEN has_bad_date IS NULL THEN 'no_dates'
            WHEN has_bad_date THEN 'bad_date'
            ELSE 'repeated_date' END AS problem
FROM snapshot_files LEFT JOIN headers USING (file_id) LEFT JOIN labels USING (file_id)
WHERE file_id NOT IN (SELECT file_id FROM {{readable_files}})
