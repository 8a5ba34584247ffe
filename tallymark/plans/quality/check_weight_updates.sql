SELECT course_id, count(*) FILTER (new_weight <> weight_percentage) AS weights_changed,
       sum(weight_percentage)::DECIMAL(14, 2) AS total_before,
       sum(new_weight)::DECIMAL(14, 2) AS total_after
FROM (
    SELECT c.*, coalesce(arg_max(e.weight_percentage, e.edit_id), c.weight_percentage) AS new_weight
    FROM categories c
    LEFT JOIN category_edits e
        ON e.category_id = c.category_id AND e.course_id = c.course_id
       AND e.kind = 'update' AND e.weight_percentage >= 0
    GROUP BY c.category_id, c.course_id, c.category_name, c.weight_percentage
)
GROUP BY course_id
HAVING weights_changed > 0 AND total_after > 100
