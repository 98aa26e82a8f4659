WITH newest AS (
    SELECT file_id, feed_id, dataset FROM snapshot_files
    WHERE dataset IN ('confirmed', 'deaths')
    QUALIFY row_number() OVER (PARTITION BY feed_id, dataset ORDER BY landed_at DESC, file_id DESC) = 1
), keyed AS (
    SELECT feed_id, dataset, cumulative_count, malformed,
           struct_pack(country_region, province_state, obs_date, latitude, longitude) AS place
    FROM {{named_snapshot_cells}} JOIN newest USING (file_id)
), paired AS (
    SELECT feed_id, unnest(place), c.cumulative_count AS confirmed, d.cumulative_count AS deaths
    FROM (SELECT * FROM keyed WHERE dataset = 'confirmed') c
    FULL JOIN (SELECT * FROM keyed WHERE dataset = 'deaths') d USING (feed_id, place)
), clean AS (
    SELECT *, confirmed - coalesce(lag(confirmed) OVER w, 0) AS new_confirmed,
           deaths - coalesce(lag(deaths) OVER w, 0) AS new_deaths
    FROM paired
    WINDOW w AS (PARTITION BY feed_id, country_region, province_state
                 ORDER BY obs_date, latitude, longitude, confirmed, deaths)
), passing AS (
    SELECT feed_id, count(*) AS row_count, max(obs_date) AS last_date,
           coalesce(sum(new_confirmed), 0)::DOUBLE AS total_new_confirmed,
           coalesce(sum(new_deaths), 0)::DOUBLE AS total_new_deaths,
           count(*) FILTER (new_confirmed < 0 OR new_deaths < 0) AS correction_rows
    FROM clean
    GROUP BY 1
    HAVING 100 * count(*) FILTER (deaths <= confirmed) > 99 * count(*)
       AND count(*) FILTER (country_region IS NULL OR confirmed < 0 OR deaths < 0
                            OR abs(latitude) > 90 OR abs(longitude) > 180) = 0
), statuses AS (
    SELECT DISTINCT feed_id,
           CASE WHEN feed_id NOT IN (SELECT feed_id FROM newest GROUP BY 1 HAVING count(*) = 2) THEN 'missing_file'
                WHEN feed_id IN (SELECT feed_id FROM newest ANTI JOIN {{readable_files}} USING (file_id))
                THEN 'bad_header'
                WHEN feed_id IN (SELECT feed_id FROM keyed WHERE malformed) THEN 'bad_value'
                WHEN feed_id NOT IN (SELECT feed_id FROM passing) THEN 'gate_failed'
                ELSE 'published' END AS status
    FROM snapshot_files
)
SELECT s.*, p.* EXCLUDE (feed_id)
FROM statuses s LEFT JOIN passing p ON s.feed_id = p.feed_id AND status = 'published'
