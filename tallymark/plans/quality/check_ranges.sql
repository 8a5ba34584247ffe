SELECT line_id, target_table,
       CASE target_table WHEN 'categories' THEN 'weight_percentage'
            WHEN 'assignments' THEN 'max_points' ELSE 'score'
       END AS column_name,
       amount::DECIMAL(7, 2) AS amount
FROM ($typed_lines)
WHERE CASE target_table
          WHEN 'categories' THEN abs(amount) < 1000 AND amount NOT BETWEEN 0 AND 100
          WHEN 'assignments' THEN abs(amount) < 100000 AND amount <= 0
          WHEN 'scores' THEN abs(amount) < 100000 AND amount < 0
      END
