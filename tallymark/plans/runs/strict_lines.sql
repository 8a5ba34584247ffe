-- The decisions of a strict load, as named subqueries that end with all vetted lines.
lines AS MATERIALIZED (
    SELECT *,
           CASE WHEN row_id IS NULL OR line_id IN (SELECT line_id FROM ($check_not_null))
                     THEN 'null_value'
                WHEN line_id IN (SELECT line_id FROM ($check_types)) THEN 'bad_type'
                WHEN line_id IN (SELECT line_id FROM ($check_ranges)) THEN 'out_of_range'
           END AS fault
    FROM ($typed_lines)
),
$parent_lines,
balanced_lines AS (
    SELECT * REPLACE (coalesce(fault, if(sum(amount) OVER (PARTITION BY fault, course_id) <> 100,
                                         'weights_not_100', NULL)) AS fault)
    FROM category_lines
),
assignment_lines AS (
    WITH candidates AS (
        SELECT l.* REPLACE (coalesce(l.fault, if(c.line_id IS NULL, 'orphan', NULL)) AS fault)
        FROM lines l
        LEFT JOIN (FROM balanced_lines WHERE fault IS NULL) c USING (course_id, category_id)
        WHERE l.target_table = 'assignments'
    )
    $without_repeats
),
score_lines AS (
    WITH candidates AS (
        SELECT l.* REPLACE (
            coalesce(l.fault, CASE WHEN a.line_id IS NULL OR e.line_id IS NULL THEN 'orphan'
                                   WHEN l.amount > a.amount THEN 'score_over_max' END) AS fault)
        FROM lines l
        LEFT JOIN (FROM assignment_lines WHERE fault IS NULL) a USING (course_id, assignment_id)
        LEFT JOIN (FROM enrollment_lines WHERE fault IS NULL) e
            ON e.course_id = l.course_id AND e.student_id = l.student_id
        WHERE l.target_table = 'scores'
    )
    $without_repeats
),
vetted AS (
    FROM student_lines UNION ALL FROM course_lines UNION ALL FROM enrollment_lines
    UNION ALL FROM balanced_lines UNION ALL FROM assignment_lines UNION ALL FROM score_lines
)
