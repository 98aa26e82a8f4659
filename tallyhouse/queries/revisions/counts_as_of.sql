WITH known AS (
    SELECT * FROM count_reports
    WHERE published_at <= TIMESTAMP '2024-05-20 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY dataset, country_region, province_state, obs_date
                               ORDER BY published_at DESC, report_id DESC) = 1
)
SELECT dataset, country_region, province_state, obs_date, known.report_id, known.cumulative_count,
       known.cumulative_count IS DISTINCT FROM latest.cumulative_count AS revised_later
FROM known JOIN {{current_cells}} latest USING (dataset, country_region, province_state, obs_date)
