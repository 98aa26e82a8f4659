WITH raw_rows AS {{transform_and_validate}}
SELECT * FROM {{country_mart_of_raw_rows}}
