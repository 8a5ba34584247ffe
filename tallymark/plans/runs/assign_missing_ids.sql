SELECT line_id, target_table,
       coalesce(l.row_id,
                coalesce(max(l.row_id) OVER (PARTITION BY target_table), 0)
                + row_number() OVER (PARTITION BY target_table, l.row_id ORDER BY line_id))
           AS row_id,
       l.row_id IS NULL AS assigned
FROM ($known_lines) l
