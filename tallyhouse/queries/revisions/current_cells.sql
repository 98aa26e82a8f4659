SELECT dataset, country_region, province_state, obs_date, report_id, published_at, cumulative_count
FROM count_reports
QUALIFY row_number() OVER (PARTITION BY dataset, country_region, province_state, obs_date
                           ORDER BY published_at DESC, report_id DESC) = 1
