WITH days AS (
    SELECT *, avg(new_confirmed) OVER (PARTITION BY country_region) AS overall FROM {{country_daily}}
)
SELECT country_region, isodow(report_date)::INT AS weekday_no, count(*) AS day_count,
       count(*) FILTER (new_confirmed = 0) AS zero_days, avg(new_confirmed) AS mean_new_confirmed,
       CASE WHEN max(overall) > 0 THEN avg(new_confirmed) / max(overall) END AS weekday_factor
FROM days
GROUP BY 1, 2
