SELECT line_id, target_table, min(line_id) OVER (PARTITION BY target_table, parts) AS first_line_id
FROM (
    SELECT line_id, target_table,
           if(target_table = 'courses',
              list_append(unique_key[:3], lower(strip_accents(course_year))), unique_key) AS parts
    FROM ($typed_lines)
)
WHERE list_count(parts) = len(parts)
QUALIFY line_id > first_line_id
