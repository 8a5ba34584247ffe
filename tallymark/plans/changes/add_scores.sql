WITH outcomes AS (
    SELECT entry_id, assignment_id, student_id,
           coalesce(fault, if(s.score_id IS NULL AND row_number() OVER pair = 1,
                              'accepted', 'duplicate_key')) AS outcome
    FROM ($screened_entries)
    LEFT JOIN scores s USING (student_id, assignment_id)
    WHERE kind = 'insert'
    WINDOW pair AS (PARTITION BY fault, student_id, assignment_id ORDER BY entered_at, entry_id)
)
SELECT *,
       CASE WHEN outcome = 'accepted'
            THEN (SELECT coalesce(max(score_id), 0) FROM scores)
                 + row_number() OVER (PARTITION BY outcome ORDER BY entry_id)
       END AS score_id
FROM outcomes
