WITH vetted AS (
    SELECT c.*, coalesce(listed, weight_percentage) AS proposed,
           CASE WHEN count(listed) OVER course = 0 THEN 'untouched'
                WHEN sum(proposed) OVER course > 100 THEN 'weights_over_100'
                ELSE 'applied'
           END AS outcome
    FROM categories c
    LEFT JOIN (
        SELECT course_id, category_id, arg_min(new_weight_percentage, change_id) AS listed
        FROM weight_changes
        WHERE new_weight_percentage BETWEEN 0 AND 100
        GROUP BY ALL
    ) USING (course_id, category_id)
    WINDOW course AS (PARTITION BY course_id)
)
SELECT category_id, course_id,
       if(outcome = 'applied', proposed, weight_percentage) AS weight_percentage, outcome
FROM vetted
