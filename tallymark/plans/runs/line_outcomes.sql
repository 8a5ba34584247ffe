-- Every import line's outcome and stored amount, from the vetted lines of the known tables.
SELECT line_id, i.target_table,
       if(j.line_id IS NULL, 'unknown_table', coalesce(fault, 'loaded')) AS outcome,
       if(fault IS NULL, amount, NULL) AS amount
FROM (SELECT DISTINCT line_id, target_table FROM import_rows) i
LEFT JOIN vetted j USING (line_id)
