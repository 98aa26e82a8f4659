SELECT dataset, country_region, count(*) AS cell_count,
       list_sort(list(first_delay))[(count(*) + 1) // 2]::INT AS first_delay_p50,
       list_sort(list(first_delay))[(9 * count(*) + 9) // 10]::INT AS first_delay_p90,
       list_sort(list(last_delay))[(9 * count(*) + 9) // 10]::INT AS last_delay_p90,
       max(last_delay)::INT AS last_delay_max
FROM {{first_and_last_reports}}
GROUP BY 1, 2
