SELECT * REPLACE (coalesce(new_deaths < 0, false) AS is_data_correction),
       coalesce(new_confirmed < 0, false) AND NOT coalesce(new_deaths < 0, false) AS missed_correction
FROM {{clean_rows}}
