SELECT date_trunc('hour', published_at) AS hour_start, dataset, count(*) AS report_count,
       count(*) FILTER (cumulative_count IS NULL) AS null_reports,
       count(*) FILTER (cumulative_count < 0) AS negative_reports,
       count(*) FILTER (published_at::DATE - obs_date > 1) AS late_reports
FROM (SELECT DISTINCT * FROM count_reports)
GROUP BY 1, 2
