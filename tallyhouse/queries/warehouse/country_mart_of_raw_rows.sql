-- The including statement defines raw_rows.
WITH sums AS (
    SELECT obs_date AS report_date, country_region,
           coalesce(sum(cumulative_confirmed), 0) AS c, coalesce(sum(cumulative_deaths), 0) AS d,
           coalesce(sum(new_confirmed), 0) AS new_confirmed, coalesce(sum(new_deaths), 0) AS new_deaths,
           bool_or(is_data_correction) AS had_data_correction
    FROM raw_rows
    GROUP BY 1, 2
)
SELECT report_date, country_region, c::BIGINT AS cumulative_confirmed, d::BIGINT AS cumulative_deaths,
       new_confirmed, new_deaths, had_data_correction,
       CASE WHEN c > 0 THEN (sign(d) * ((200000 * abs(d) + c) // (2 * c)))::DOUBLE / 1000 END AS case_fatality_rate_pct,
       avg(new_confirmed) OVER (PARTITION BY country_region ORDER BY report_date ROWS 6 PRECEDING)
           AS new_confirmed_7day_avg
FROM sums
