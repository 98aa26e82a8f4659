WITH steps AS (
    SELECT (country_region, province_state) AS series, report_date, cumulative_confirmed AS total,
           row_number() OVER w AS place, cumulative_confirmed - lag(cumulative_confirmed) OVER w AS step
    FROM {{series_day_totals}}
    WINDOW w AS (PARTITION BY country_region, province_state ORDER BY report_date)
), falls AS (
    SELECT f.series, f.place,
           1.5 * greatest(median(o.step::DOUBLE) FILTER (abs(o.place - f.place) <= 7), 0) - f.step / 2 AS jump,
           min({'place': o.place, 'step': o.step}) FILTER (o.place > f.place AND o.total > f.total - f.step / 2) AS back,
           max(o.place + 1) FILTER (o.place < f.place AND o.total < f.total - f.step / 2) AS up
    FROM steps f JOIN steps o USING (series)
    WHERE f.step < 0
    GROUP BY f.series, f.place, f.step
), readings AS (
    SELECT f.series, CASE WHEN back.step >= jump THEN range(f.place, back.place) END AS dip,
           CASE WHEN u.step >= jump AND f.place - up <= 7 THEN range(up, f.place) END AS spike
    FROM falls f LEFT JOIN steps u ON u.series = f.series AND u.place = f.up
), slips AS (
    SELECT series, unnest(if(len(spike) < len(dip), spike, coalesce(dip, spike))) AS place FROM readings
), filed AS (
    SELECT series, report_date, total - lag(total, 1, 0) OVER (PARTITION BY series ORDER BY place) AS rise,
           max(report_date) OVER (PARTITION BY series) AS last_date
    FROM steps ANTI JOIN slips USING (series, place)
), moves AS (
    SELECT * FROM filed WHERE rise <> 0
), calendar AS (
    SELECT country_region, province_state, (country_region, province_state) AS series,
           min(obs_date) + unnest(range(max(obs_date) - min(obs_date) + 1))::INT AS report_date
    FROM location_daily
    GROUP BY 1, 2
), days AS (
    SELECT c.*, coming.rise, (coming.report_date - past.report_date)::INT AS span,
           CASE WHEN f.rise IS NULL THEN 'unreported'
                WHEN past.rise IS NULL THEN if(coming.report_date = c.report_date, 'opening', 'not_started')
                WHEN coming.rise > 0 THEN if(span = 1, 'counted', 'spread')
                WHEN f.rise < 0 THEN 'correction'
                WHEN coming.rise IS NULL AND f.last_date - past.report_date <= 7 THEN 'pending'
                ELSE 'held' END AS basis
    FROM calendar c
    ASOF LEFT JOIN filed f ON f.series = c.series AND c.report_date <= f.report_date
    ASOF LEFT JOIN moves coming ON coming.series = c.series AND c.report_date <= coming.report_date
    ASOF LEFT JOIN moves past ON past.series = c.series AND c.report_date > past.report_date
)
SELECT country_region, province_state, report_date,
       CASE WHEN basis IN ('opening', 'counted', 'spread') THEN rise / coalesce(span, 1)
            WHEN basis IN ('not_started', 'held', 'pending') THEN 0 END AS cases,
       CASE WHEN basis IN ('counted', 'spread') THEN span END AS days_spanned, basis
FROM days
