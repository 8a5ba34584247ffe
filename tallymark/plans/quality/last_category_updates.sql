-- Each category with the course and weight that its last complete update asks for.
SELECT c.*, coalesce(e.course_id, c.course_id) AS new_course_id,
       coalesce(e.weight_percentage, c.weight_percentage) AS new_weight
FROM categories c
LEFT JOIN (
    SELECT * FROM category_edits
    WHERE kind = 'update' AND course_id IS NOT NULL AND weight_percentage IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY edit_id DESC) = 1
) e USING (category_id)
