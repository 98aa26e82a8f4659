SELECT dataset, country_region, obs_date, count(*) AS cell_count,
       count(*) FILTER (first_count IS DISTINCT FROM last_count) AS revised_cells,
       coalesce(sum(first_count), 0)::BIGINT AS first_total, coalesce(sum(last_count), 0)::BIGINT AS current_total,
       current_total - first_total AS drift
FROM {{first_and_last_reports}}
GROUP BY 1, 2, 3
