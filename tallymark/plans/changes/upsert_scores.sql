SELECT student_id, assignment_id,
       coalesce(c.score_id,
                (SELECT coalesce(max(score_id), 0) FROM scores)
                + row_number() OVER (PARTITION BY c.score_id IS NULL ORDER BY entry_id))
           AS score_id,
       score,
       CASE WHEN stored_score IS NULL THEN 'inserted'
            WHEN stored_score <> score THEN 'changed'
            ELSE 'unchanged'
       END AS status
FROM ($current_scores) c
