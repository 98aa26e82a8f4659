WITH instants AS (
    SELECT * FROM count_reports
    QUALIFY row_number() OVER (PARTITION BY dataset, country_region, province_state, obs_date, published_at
                               ORDER BY report_id DESC) = 1
), starts AS (
    SELECT * FROM instants
    WINDOW cell AS (PARTITION BY dataset, country_region, province_state, obs_date ORDER BY published_at)
    QUALIFY row_number() OVER cell = 1 OR cumulative_count IS DISTINCT FROM lag(cumulative_count) OVER cell
)
SELECT dataset, country_region, province_state, obs_date, row_number() OVER w::INT AS version_no, cumulative_count,
       published_at AS valid_from, lead(published_at) OVER w AS valid_to
FROM starts
WINDOW w AS (PARTITION BY dataset, country_region, province_state, obs_date ORDER BY published_at)
