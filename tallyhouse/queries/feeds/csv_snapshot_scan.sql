WITH lines AS (
    SELECT file_id,
           [CASE WHEN field NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan') THEN field END
            FOR field IN fields] AS fields
    FROM {{snapshot_lines}}
    WHERE line_no > 1 AND file_id IN (SELECT file_id FROM {{readable_files}})
), texts AS (
    SELECT file_id, fields[1] AS province_state, fields[2] AS country_region, obs_date,
           trim(fields[3], ' ') AS lat, trim(fields[4], ' ') AS lon, trim(fields[field_no], ' ') AS cell
    FROM lines JOIN {{date_header_check}} USING (file_id)
)
SELECT file_id, province_state, country_region,
       CASE WHEN lat SIMILAR TO '[+-]?[0-9]{1,18}(\.[0-9]+)?' THEN lat::DOUBLE END AS latitude,
       CASE WHEN lon SIMILAR TO '[+-]?[0-9]{1,18}(\.[0-9]+)?' THEN lon::DOUBLE END AS longitude,
       obs_date,
       CASE WHEN cell SIMILAR TO '[+-]?[0-9]{1,18}(\.0+)?' THEN split_part(cell, '.', 1)::BIGINT END
           AS cumulative_count,
       (lat IS NOT NULL AND latitude IS NULL) OR (lon IS NOT NULL AND longitude IS NULL)
           OR (cell IS NOT NULL AND cumulative_count IS NULL) AS malformed
FROM texts
