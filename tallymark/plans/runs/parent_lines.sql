-- The decisions on the four tables that both profiles load alike, as named subqueries over lines.
student_lines AS (
    WITH candidates AS (FROM lines WHERE target_table = 'students')
    $without_repeats
),
course_lines AS (
    WITH candidates AS (FROM lines WHERE target_table = 'courses')
    $without_repeats
),
enrollment_lines AS (
    WITH candidates AS (
        SELECT l.* REPLACE (
            coalesce(l.fault, if(s.line_id IS NULL OR c.line_id IS NULL, 'orphan', NULL)) AS fault)
        FROM lines l
        LEFT JOIN (FROM student_lines WHERE fault IS NULL) s ON s.student_id = l.student_id
        LEFT JOIN (FROM course_lines WHERE fault IS NULL) c ON c.course_id = l.course_id
        WHERE l.target_table = 'enrollments'
    )
    $without_repeats
),
category_lines AS (
    WITH candidates AS (
        SELECT l.* REPLACE (coalesce(l.fault, if(c.line_id IS NULL, 'orphan', NULL)) AS fault)
        FROM lines l
        LEFT JOIN (FROM course_lines WHERE fault IS NULL) c USING (course_id)
        WHERE l.target_table = 'categories'
    )
    $without_repeats
)
