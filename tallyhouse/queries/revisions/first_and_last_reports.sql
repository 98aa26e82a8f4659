SELECT dataset, country_region, province_state, obs_date,
       first(cumulative_count ORDER BY published_at, report_id) AS first_count,
       last(cumulative_count ORDER BY published_at, report_id) AS last_count,
       min(published_at)::DATE - obs_date AS first_delay, max(published_at)::DATE - obs_date AS last_delay
FROM count_reports
GROUP BY 1, 2, 3, 4
