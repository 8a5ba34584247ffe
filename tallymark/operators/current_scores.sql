-- The stored scores with each pair's latest valid entry laid over them.
SELECT student_id, assignment_id, coalesce(w.score, s.score) AS score, w.entry_id, s.score_id,
       s.score AS stored_score
FROM scores s
FULL JOIN (
    SELECT * FROM ($screened_entries)
    WHERE fault IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY student_id, assignment_id ORDER BY entered_at DESC, entry_id DESC) = 1
) w USING (student_id, assignment_id)
