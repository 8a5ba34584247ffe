WITH RECURSIVE offered AS (
    SELECT e.*, c.course_id AS own_course,
           row_number() OVER (PARTITION BY c.course_id ORDER BY edit_id) AS turn
    FROM (SELECT DISTINCT * FROM category_edits WHERE kind = 'update') e
    LEFT JOIN categories c USING (category_id)
),
replay AS (
    SELECT course_id AS own_course, 0::BIGINT AS turn, NULL::TEXT AS decision,
           list(category_id ORDER BY category_id) AS ids,
           list(weight_percentage ORDER BY category_id) AS weights
    FROM categories
    GROUP BY course_id
    UNION ALL
    SELECT own_course, turn,
           CASE WHEN course_id IS NULL OR weight_percentage IS NULL THEN 'null_value'
                WHEN course_id <> own_course THEN 'category_moved'
                WHEN list_sum(proposed) > 100 THEN 'weights_over_100'
                WHEN weight_percentage < 0 THEN 'out_of_range'
                ELSE 'accepted'
           END AS vetted,
           ids, if(vetted = 'accepted', proposed, weights)
    FROM (
        SELECT o.*, ids, weights,
               list_transform(weights, lambda w, i: if(ids[i] = category_id, weight_percentage, w))
                   AS proposed
        FROM replay r
        JOIN offered o ON o.own_course = r.own_course AND o.turn = r.turn + 1
    )
)
SELECT edit_id, category_id, coalesce(decision, 'no_such_category') AS outcome,
       list_sum(weights)::DECIMAL(14, 2) AS course_total
FROM offered
LEFT JOIN replay USING (own_course, turn)
