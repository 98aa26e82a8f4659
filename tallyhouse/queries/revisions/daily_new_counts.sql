SELECT dataset, country_region, province_state, obs_date, cumulative_count,
       (cumulative_count - coalesce(lag(cumulative_count) OVER w, 0))::DOUBLE AS new_count,
       coalesce(new_count < 0, false) AS is_data_correction
FROM {{current_cells}}
WINDOW w AS (PARTITION BY dataset, country_region, province_state ORDER BY obs_date)
