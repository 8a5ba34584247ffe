WITH RECURSIVE offered AS (
    SELECT *, lower(strip_accents(category_name)) AS name,
           row_number() OVER (PARTITION BY course_id ORDER BY edit_id) AS turn
    FROM (SELECT DISTINCT * FROM category_edits WHERE kind = 'insert')
),
replay AS (
    SELECT course_id, 0::BIGINT AS turn, NULL::TEXT AS decision,
           coalesce(sum(weight_percentage), 0)::DECIMAL(14, 2) AS total,
           list(lower(strip_accents(category_name))) AS names
    FROM courses
    LEFT JOIN categories USING (course_id)
    GROUP BY course_id
    UNION ALL
    SELECT o.course_id, o.turn,
           CASE WHEN name IS NULL OR weight_percentage IS NULL OR length(category_name) > 50
                     THEN 'unreadable'
                WHEN total + weight_percentage > 100 THEN 'weights_over_100'
                WHEN weight_percentage < 0 THEN 'out_of_range'
                WHEN list_contains(names, name) THEN 'duplicate_key'
                ELSE 'accepted'
           END AS vetted,
           if(vetted = 'accepted', total + weight_percentage, total),
           if(vetted = 'accepted', list_append(names, name), names)
    FROM replay r
    JOIN offered o ON o.course_id = r.course_id AND o.turn = r.turn + 1
),
outcomes AS (
    SELECT edit_id, course_id,
           CASE WHEN course_id IS NULL OR name IS NULL OR weight_percentage IS NULL
                     THEN 'null_value'
                WHEN length(category_name) > 50 THEN 'bad_type'
                ELSE coalesce(decision, 'orphan')
           END AS outcome
    FROM offered
    LEFT JOIN replay USING (course_id, turn)
)
SELECT *,
       CASE WHEN outcome = 'accepted'
            THEN (SELECT coalesce(max(category_id), 0) FROM categories)
                 + row_number() OVER (PARTITION BY outcome ORDER BY edit_id)
       END AS category_id
FROM outcomes
