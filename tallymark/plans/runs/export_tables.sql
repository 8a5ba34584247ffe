SELECT table_name, row_id,
       row_number() OVER (PARTITION BY table_name ORDER BY row_id) AS sort_position, row_text
FROM ($table_contents)
