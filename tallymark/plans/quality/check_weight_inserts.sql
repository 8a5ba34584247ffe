SELECT edit_id, course_id,
       CAST(coalesce(stored, 0)
            + sum(weight_percentage) OVER (PARTITION BY course_id ORDER BY edit_id)
            AS DECIMAL(14, 2)) AS projected_total
FROM (SELECT DISTINCT * FROM category_edits)
LEFT JOIN (SELECT course_id, sum(weight_percentage) AS stored FROM categories GROUP BY ALL)
    USING (course_id)
WHERE kind = 'insert' AND course_id IS NOT NULL AND weight_percentage >= 0
QUALIFY projected_total > 100
