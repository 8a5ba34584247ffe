WITH levels AS (
    SELECT course_id, arg_max(weight_percentage, edit_id) AS level
    FROM category_edits
    JOIN (SELECT course_id, count(*) AS size FROM categories GROUP BY ALL) USING (course_id)
    WHERE kind = 'set_all' AND weight_percentage * size BETWEEN 0 AND 100
    GROUP BY course_id
)
SELECT category_id, course_id, coalesce(level, c.weight_percentage) AS weight_percentage,
       coalesce(level <> c.weight_percentage, false) AS changed
FROM categories c
LEFT JOIN levels USING (course_id)
