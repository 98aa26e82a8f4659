SELECT dataset, country_region, province_state, obs_date, cumulative_count,
       lag(obs_date) OVER w AS previous_date, lag(cumulative_count) OVER w AS previous_count,
       (cumulative_count - coalesce(previous_count, 0))::DOUBLE AS new_count
FROM {{current_cells}}
WINDOW w AS (PARTITION BY dataset, country_region, province_state ORDER BY obs_date)
QUALIFY new_count < 0
