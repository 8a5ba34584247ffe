WITH events AS (
    SELECT student_id, assignment_id, score, entry_id, entered_at
    FROM ($screened_entries)
    WHERE fault IS NULL
    UNION ALL
    SELECT student_id, assignment_id, score, NULL, NULL FROM scores
),
changes AS (
    SELECT * FROM events
    QUALIFY score IS DISTINCT FROM lag(score) OVER (
        PARTITION BY student_id, assignment_id ORDER BY entered_at NULLS FIRST, entry_id)
)
SELECT student_id, assignment_id, row_number() OVER pair AS version_no, score, entry_id,
       entered_at AS valid_from, lead(entered_at) OVER pair AS valid_to
FROM changes
WINDOW pair AS (PARTITION BY student_id, assignment_id ORDER BY entered_at NULLS FIRST, entry_id)
