WITH newest AS (
    SELECT * FROM {{readable_files}}
    WHERE dataset IN ('confirmed', 'deaths')
    QUALIFY row_number() OVER (PARTITION BY feed_id, dataset ORDER BY landed_at DESC, file_id DESC) = 1
)
SELECT feed_id, dataset, file_id, province_state, country_region, obs_date, cumulative_count
FROM {{named_snapshot_cells}} JOIN newest USING (file_id)
