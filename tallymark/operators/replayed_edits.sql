-- Each course's stored category ids, and all its weights after the category edits.
WITH RECURSIVE offered AS (
    SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY edit_id) AS turn
    FROM (SELECT DISTINCT * FROM category_edits)
),
replay AS (
    SELECT course_id, 0::BIGINT AS turn, 0::BIGINT AS edits_accepted,
           coalesce(ids, []) AS ids, coalesce(names, []) AS names, coalesce(weights, []) AS weights
    FROM courses
    LEFT JOIN (
        SELECT course_id, list(category_id ORDER BY category_id) AS ids,
               list(lower(strip_accents(category_name))) AS names,
               list(weight_percentage ORDER BY category_id) AS weights
        FROM categories
        GROUP BY course_id
    ) USING (course_id)
    UNION ALL
    SELECT course_id, turn, edits_accepted + if(accepted, 1, 0), ids,
           if(accepted AND kind = 'insert', list_append(names, name), names),
           if(accepted, proposed, weights)
    FROM (
        SELECT o.*, r.* EXCLUDE (course_id, turn), lower(strip_accents(category_name)) AS name,
               CASE WHEN kind = 'insert' AND length(category_name) <= 50
                         AND NOT list_contains(names, name)
                        THEN list_append(weights, weight_percentage)
                    WHEN kind = 'update' AND list_contains(ids, category_id)
                        THEN list_transform(
                            weights, lambda w, i: if(ids[i] = category_id, weight_percentage, w))
                    WHEN kind = 'set_all' AND len(weights) > 0
                        THEN list_transform(weights, lambda old: weight_percentage)
               END AS proposed,
               weight_percentage >= 0 AND list_sum(proposed) <= 100 AS accepted
        FROM replay r
        JOIN offered o ON o.course_id = r.course_id AND o.turn = r.turn + 1
    )
)
SELECT * FROM replay QUALIFY turn = max(turn) OVER (PARTITION BY course_id)
