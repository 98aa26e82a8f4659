WITH files AS (
    SELECT file_id, [line FOR line IN regexp_split_to_array(csv_text, '\r?\n') IF line <> ''] AS lines
    FROM snapshot_files
), lines AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM files
)
SELECT file_id, line_no,
       [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
FROM lines
