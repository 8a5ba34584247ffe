WITH lines AS MATERIALIZED (
    SELECT *,
           CASE WHEN row_id IS NULL OR line_id IN (
                    SELECT line_id FROM ($check_not_null)
                    WHERE (target_table, column_name) <> ('scores', 'course_id')) THEN 'null_value'
                WHEN line_id IN (SELECT line_id FROM ($check_types)) OR abs(amount) >= 1000
                     THEN 'bad_type'
                WHEN line_id IN (SELECT line_id FROM ($check_ranges)) OR amount > 100
                     THEN 'out_of_range'
           END AS fault
    FROM ($typed_lines)
),
$parent_lines,
assignment_lines AS (
    WITH candidates AS (
        SELECT l.* REPLACE (coalesce(l.fault, if(c.line_id IS NULL, 'orphan', NULL)) AS fault)
        FROM lines l
        LEFT JOIN (FROM category_lines WHERE fault IS NULL) c USING (course_id, category_id)
        WHERE l.target_table = 'assignments'
    )
    $without_repeats
),
score_lines AS (
    WITH candidates AS (
        SELECT l.* REPLACE (
            coalesce(l.fault, if(a.line_id IS NULL OR s.line_id IS NULL, 'orphan', NULL)) AS fault)
        FROM lines l
        LEFT JOIN (FROM assignment_lines WHERE fault IS NULL) a USING (assignment_id)
        LEFT JOIN (FROM student_lines WHERE fault IS NULL) s ON s.student_id = l.student_id
        WHERE l.target_table = 'scores'
    )
    $without_repeats
),
vetted AS (
    FROM student_lines UNION ALL FROM course_lines UNION ALL FROM enrollment_lines
    UNION ALL FROM category_lines UNION ALL FROM assignment_lines UNION ALL FROM score_lines
)
SELECT * REPLACE (amount::DECIMAL(5, 2) AS amount) FROM ($line_outcomes)
