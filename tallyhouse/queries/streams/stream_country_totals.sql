WITH sums AS (
    SELECT obs_date, country_region, count(DISTINCT province_state) AS provinces_reporting,
           coalesce(sum(cumulative_count) FILTER (dataset = 'confirmed'), 0) AS c,
           coalesce(sum(cumulative_count) FILTER (dataset = 'deaths'), 0) AS d
    FROM {{current_cells}}
    WHERE dataset IN ('confirmed', 'deaths')
    GROUP BY 1, 2
)
SELECT obs_date AS report_date, country_region, c::BIGINT AS cumulative_confirmed, d::BIGINT AS cumulative_deaths,
       provinces_reporting,
       CASE WHEN c > 0 THEN (sign(d) * ((200000 * abs(d) + c) // (2 * c)))::DOUBLE / 1000 END AS case_fatality_rate_pct
FROM sums
