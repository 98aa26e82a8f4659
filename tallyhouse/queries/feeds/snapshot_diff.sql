WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id, dataset ORDER BY landed_at DESC, file_id DESC) AS recency
    FROM {{readable_files}}
    QUALIFY recency <= 2 AND count(*) OVER (PARTITION BY feed_id, dataset) >= 2
), cells AS (
    SELECT feed_id, dataset, province_state, country_region, obs_date,
           bool_or(recency = 2) AS in_old, max(cumulative_count) FILTER (recency = 2) AS old_count,
           bool_or(recency = 1) AS in_new, max(cumulative_count) FILTER (recency = 1) AS new_count
    FROM {{csv_snapshot_scan}} JOIN ranked USING (file_id)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT feed_id, dataset, province_state, country_region, obs_date,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'restated' END AS change_kind,
       old_count, new_count
FROM cells
WHERE in_old <> in_new OR old_count IS DISTINCT FROM new_count
