SELECT row_id, batch_id, array_to_string(list_sort(list(column_name || ':' || check_name)), ',') AS reasons,
       count(*)::INT AS failure_count
FROM {{offered_values}}
WHERE check_name IS NOT NULL
GROUP BY 1, 2
