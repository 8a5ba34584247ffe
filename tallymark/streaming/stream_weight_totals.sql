SELECT course_id, len(weights) AS category_count,
       coalesce(list_sum(weights), 0)::DECIMAL(14, 2) AS total_weight, edits_accepted,
       CASE WHEN category_count = 0 THEN 'no_categories'
            WHEN total_weight <> 100 THEN 'weights_not_100'
            ELSE 'ok'
       END AS gate
FROM ($replayed_edits)
