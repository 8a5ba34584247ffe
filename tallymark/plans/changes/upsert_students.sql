WITH winners AS (
    SELECT line_id, first_name, last_name, email
    FROM import_rows
    WHERE target_table = 'students'
      AND length(first_name) <= 50 AND length(last_name) <= 50 AND length(email) <= 100
    QUALIFY row_number() OVER (PARTITION BY lower(strip_accents(email)) ORDER BY line_id DESC) = 1
)
SELECT coalesce(s.student_id,
                (SELECT coalesce(max(student_id), 0) FROM students)
                + row_number() OVER (PARTITION BY s.student_id IS NULL ORDER BY line_id))
           AS student_id,
       coalesce(w.first_name, s.first_name) AS first_name,
       coalesce(w.last_name, s.last_name) AS last_name,
       coalesce(s.email, w.email) AS email,
       CASE WHEN s.student_id IS NULL THEN 'inserted'
            WHEN w.first_name <> s.first_name OR w.last_name <> s.last_name THEN 'changed'
            ELSE 'unchanged'
       END AS status
FROM students s
FULL JOIN winners w ON lower(strip_accents(w.email)) = lower(strip_accents(s.email))
