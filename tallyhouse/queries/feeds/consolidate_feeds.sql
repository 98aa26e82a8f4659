WITH newest AS (
    SELECT file_id, feed_id, dataset, landed_at FROM snapshot_files
    WHERE dataset IN ('confirmed', 'deaths')
    QUALIFY row_number() OVER (PARTITION BY feed_id, dataset ORDER BY landed_at DESC, file_id DESC) = 1
), published AS (
    SELECT file_id, feed_id, dataset, max(landed_at) OVER (PARTITION BY feed_id) AS feed_time
    FROM newest JOIN {{multi_feed_refresh}} USING (feed_id)
    WHERE status = 'published'
), chosen AS (
    SELECT country_region, province_state, obs_date, count(DISTINCT feed_id) AS feed_count,
           max(figure) FILTER (dataset = 'confirmed' AND cumulative_count IS NOT NULL) AS confirmed,
           max(figure) FILTER (dataset = 'deaths' AND cumulative_count IS NOT NULL) AS deaths
    FROM (SELECT *, struct_pack(feed_time, feed_id, cumulative_count) AS figure
          FROM {{named_snapshot_cells}} JOIN published USING (file_id))
    GROUP BY 1, 2, 3
)
SELECT country_region, province_state, obs_date,
       confirmed.cumulative_count AS cumulative_confirmed, deaths.cumulative_count AS cumulative_deaths,
       (cumulative_confirmed - coalesce(lag(cumulative_confirmed) OVER w, 0))::DOUBLE AS new_confirmed,
       (cumulative_deaths - coalesce(lag(cumulative_deaths) OVER w, 0))::DOUBLE AS new_deaths,
       coalesce(new_confirmed < 0 OR new_deaths < 0, false) AS is_data_correction,
       confirmed.feed_id AS confirmed_feed_id, deaths.feed_id AS deaths_feed_id, feed_count
FROM chosen
WINDOW w AS (PARTITION BY country_region, province_state ORDER BY obs_date)
