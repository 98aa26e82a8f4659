WITH raw_rows AS {{upsert_reports}}
SELECT * FROM {{country_mart_of_raw_rows}}
