WITH RECURSIVE offered AS (
    SELECT e.*, s.score_id,
           row_number() OVER (PARTITION BY s.score_id ORDER BY entered_at, entry_id) AS turn
    FROM ($screened_entries) e
    LEFT JOIN scores s USING (student_id, assignment_id)
    WHERE kind = 'update'
),
replay AS (
    SELECT score_id, 1::BIGINT AS turn, score AS score_before FROM scores
    UNION ALL
    SELECT score_id, turn + 1, if(fault IS NULL, score, score_before)
    FROM replay
    JOIN offered USING (score_id, turn)
)
SELECT entry_id,
       CASE WHEN fault = 'null_value' THEN fault
            WHEN score_id IS NULL THEN 'no_such_score'
            ELSE coalesce(fault, if(score = score_before, 'unchanged', 'changed'))
       END AS outcome,
       score_id, score_before
FROM offered
LEFT JOIN replay USING (score_id, turn)
