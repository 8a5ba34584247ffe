SELECT line_id, target_table, if(row_id IS NULL, 'null_id', 'repeated_id') AS problem, row_id,
       nullif(count(row_id) OVER (PARTITION BY target_table, row_id), 0) AS line_count
FROM ($known_lines)
QUALIFY line_count IS DISTINCT FROM 1
