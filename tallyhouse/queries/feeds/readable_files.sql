SELECT file_id, feed_id, dataset, landed_at
FROM snapshot_files
WHERE file_id IN (SELECT file_id FROM {{snapshot_lines}}
                  WHERE line_no = 1 AND fields[:4] = ['Province/State', 'Country/Region', 'Lat', 'Long'])
  AND file_id IN (SELECT file_id FROM {{date_header_check}}
                  GROUP BY 1 HAVING NOT bool_or(obs_date IS NULL OR is_repeat))
