WITH converted AS (
    SELECT row_id, map(list(column_name), list(accepted)) AS value,
           coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (check_name = 'coerce'), '')
               AS failed_columns
    FROM {{offered_values}}
    GROUP BY 1
)
SELECT row_id, batch_id, province_state, country_region,
       value['latitude']::DOUBLE AS latitude, value['longitude']::DOUBLE AS longitude,
       value['cumulative_confirmed']::BIGINT AS cumulative_confirmed, value['obs_date']::DATE AS obs_date,
       value['cumulative_deaths']::BIGINT AS cumulative_deaths, value['new_confirmed']::DOUBLE AS new_confirmed,
       value['is_data_correction']::BOOLEAN AS is_data_correction, value['new_deaths']::DOUBLE AS new_deaths,
       remarks, failed_columns
FROM candidate_rows JOIN converted USING (row_id)
