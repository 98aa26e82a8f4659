SELECT file_id, feed_id, dataset,
       CASE WHEN dataset NOT IN ('confirmed', 'deaths') THEN 'refused'
            WHEN row_number() OVER (PARTITION BY feed_id, dataset ORDER BY landed_at DESC, file_id DESC) = 1
            THEN 'current' ELSE 'superseded' END AS status,
       CASE WHEN status = 'current' THEN dataset || '_global_raw.csv' END AS file_name,
       strlen(csv_text) AS size_bytes, sha256(csv_text) AS digest
FROM snapshot_files
