WITH proposals AS (
    SELECT course_id,
           count(DISTINCT category_id) = count(*)
               AND count(*) FILTER (new_weight_percentage BETWEEN 0 AND 100) = count(*) AS sound
    FROM (SELECT DISTINCT * FROM weight_changes)
    GROUP BY course_id
),
vetted AS (
    SELECT c.*, coalesce(listed, 0) AS proposed,
           CASE WHEN sound IS NULL THEN 'untouched'
                WHEN NOT sound THEN 'bad_rows'
                WHEN sum(coalesce(listed, 0)) OVER (PARTITION BY course_id) = 100 THEN 'applied'
                ELSE 'weights_not_100'
           END AS outcome
    FROM categories c
    LEFT JOIN proposals USING (course_id)
    LEFT JOIN (
        SELECT course_id, category_id, max(new_weight_percentage) AS listed
        FROM weight_changes
        GROUP BY ALL
    ) USING (course_id, category_id)
)
SELECT category_id, course_id, category_name,
       if(outcome = 'applied', proposed, weight_percentage)::DECIMAL(5, 2) AS weight_percentage,
       outcome
FROM vetted
