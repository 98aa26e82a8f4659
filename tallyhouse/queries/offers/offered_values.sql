-- One row per offered value: its text, the trimmed text if that converts, and the check that it fails.
WITH texts AS (
    SELECT row_id, batch_id, column_name, given, trim(given, ' ') AS bare
    FROM candidate_rows
    UNPIVOT INCLUDE NULLS (given FOR column_name IN (
        province_state, country_region, latitude, longitude, cumulative_confirmed,
        obs_date, cumulative_deaths, new_confirmed, is_data_correction, new_deaths))
), forms AS (
    SELECT *, CASE
        WHEN column_name IN ('province_state', 'country_region') THEN given
        WHEN column_name = 'is_data_correction' THEN if(lower(bare) IN ('true', 'false'), bare, NULL)
        WHEN column_name = 'obs_date' THEN
            if(bare SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?'
               AND try_cast(bare[:10] AS DATE) >= DATE '0001-01-01', bare[:10], NULL)
        WHEN column_name LIKE 'cumulative%' THEN
            if(bare SIMILAR TO '[+-]?[0-9]{1,18}(\.0+)?', split_part(bare, '.', 1), NULL)
        ELSE if(bare SIMILAR TO '[+-]?[0-9]{1,18}(\.[0-9]+)?', bare, NULL) END AS accepted
    FROM texts
)
SELECT row_id, batch_id, column_name, given, accepted,
       CASE WHEN given IS NOT NULL AND accepted IS NULL THEN 'coerce'
            WHEN given IS NULL AND column_name IN ('province_state', 'country_region', 'obs_date', 'is_data_correction')
            THEN 'not_null'
            WHEN column_name = 'latitude' AND abs(try_cast(accepted AS DOUBLE)) > 90 THEN 'in_range'
            WHEN column_name = 'longitude' AND abs(try_cast(accepted AS DOUBLE)) > 180 THEN 'in_range'
            WHEN column_name LIKE 'cumulative%' AND try_cast(accepted AS DOUBLE) < 0 THEN 'non_negative'
       END AS check_name
FROM forms
