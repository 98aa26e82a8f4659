WITH figures AS (
    SELECT feed_id, dataset, country_region, province_state, obs_date, max(cumulative_count) AS figure
    FROM {{stream_snapshot_refresh}}
    WHERE country_region IS NOT NULL AND cumulative_count IS NOT NULL
    GROUP BY ALL
)
SELECT dataset, country_region, province_state, obs_date, count(*) AS feed_count,
       min(figure) AS lowest_count, first(feed_id ORDER BY figure, feed_id) AS lowest_feed_id,
       max(figure) AS highest_count, first(feed_id ORDER BY figure DESC, feed_id) AS highest_feed_id
FROM figures
GROUP BY 1, 2, 3, 4
HAVING count(DISTINCT figure) > 1
