SELECT c.report_id AS confirmed_report_id, d.report_id AS deaths_report_id,
       coalesce(c.country_region, d.country_region) AS country_region,
       coalesce(c.province_state, d.province_state) AS province_state,
       coalesce(c.obs_date, d.obs_date) AS obs_date,
       c.cumulative_count AS cumulative_confirmed, d.cumulative_count AS cumulative_deaths,
       coalesce(d.cumulative_count > c.cumulative_count, false) AS deaths_exceed
FROM (SELECT DISTINCT * FROM count_reports WHERE dataset = 'confirmed') c
FULL JOIN (SELECT DISTINCT * FROM count_reports WHERE dataset = 'deaths') d
  ON c.country_region = d.country_region AND c.province_state = d.province_state AND c.obs_date = d.obs_date
 AND d.published_at BETWEEN c.published_at - INTERVAL 1 HOUR AND c.published_at + INTERVAL 1 HOUR
