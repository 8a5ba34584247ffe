WITH $strict_lines,
loaded AS MATERIALIZED (FROM vetted WHERE fault IS NULL),
merged_students AS (
    WITH taken AS (SELECT student_id AS id FROM students),
    offered AS (
        SELECT l.*, s.student_id AS holder, NULL AS refusal
        FROM loaded l LEFT JOIN students s ON l.unique_key = [lower(strip_accents(s.email))]
        WHERE target_table = 'students'
    )
    $merge_outcomes
),
merged_courses AS (
    WITH taken AS (SELECT course_id AS id FROM courses),
    offered AS (
        SELECT l.*, c.course_id AS holder, NULL AS refusal
        FROM loaded l LEFT JOIN courses c ON l.unique_key = list_transform(
            [c.department, c.course_number, c.semester, c.course_year::TEXT],
            lambda part: lower(strip_accents(part)))
        WHERE target_table = 'courses'
    )
    $merge_outcomes
),
translated AS MATERIALIZED (
    SELECT l.* REPLACE (
        if(l.target_table = 'students', NULL, c.merged_id) AS course_id,
        if(l.target_table IN ('students', 'enrollments', 'scores'), s.merged_id, NULL) AS student_id)
    FROM loaded l
    LEFT JOIN merged_courses c ON c.row_id = l.course_id
    LEFT JOIN merged_students s ON s.row_id = l.student_id
),
merged_enrollments AS (
    WITH taken AS (SELECT enrollment_id AS id FROM enrollments),
    offered AS (
        SELECT l.*, e.enrollment_id AS holder, NULL AS refusal
        FROM translated l LEFT JOIN enrollments e USING (student_id, course_id)
        WHERE target_table = 'enrollments'
    )
    $merge_outcomes
),
merged_categories AS (
    WITH taken AS (SELECT category_id AS id FROM categories),
    totals AS (SELECT course_id, sum(weight_percentage) AS stored FROM categories GROUP BY ALL),
    offered AS (
        SELECT l.*, c.category_id AS holder,
               if(coalesce(stored, 0) + sum(amount) FILTER (c.category_id IS NULL)
                      OVER (PARTITION BY l.course_id) > 100, 'weights_over_100', NULL) AS refusal
        FROM translated l
        LEFT JOIN totals t ON t.course_id = l.course_id
        LEFT JOIN categories c
            ON c.course_id = l.course_id AND lower(strip_accents(c.category_name)) = unique_key[2]
        WHERE target_table = 'categories'
    )
    $merge_outcomes
),
merged_assignments AS (
    WITH taken AS (SELECT assignment_id AS id FROM assignments),
    offered AS (
        SELECT l.* REPLACE (coalesce(a.max_points, l.amount) AS amount),
               if(c.merged_id IS NULL, NULL, a.assignment_id) AS holder,
               if(c.merged_id IS NULL, 'orphan', NULL) AS refusal
        FROM translated l
        JOIN merged_categories c ON c.row_id = l.category_id
        LEFT JOIN assignments a
            ON a.course_id = l.course_id AND lower(strip_accents(a.assignment_name)) = unique_key[2]
        WHERE target_table = 'assignments'
    )
    $merge_outcomes
),
merged_scores AS (
    WITH taken AS (SELECT score_id AS id FROM scores),
    offered AS (
        SELECT l.*, s.score_id AS holder,
               CASE WHEN a.merged_id IS NULL THEN 'orphan'
                    WHEN l.amount > a.amount THEN 'score_over_max' END AS refusal
        FROM translated l
        JOIN merged_assignments a ON a.row_id = l.assignment_id
        LEFT JOIN scores s ON s.student_id = l.student_id AND s.assignment_id = a.merged_id
        WHERE target_table = 'scores'
    )
    $merge_outcomes
)
SELECT line_id, target_table, outcome, merged_id, course_id, student_id
FROM translated JOIN (
    FROM merged_students UNION ALL FROM merged_courses UNION ALL FROM merged_enrollments
    UNION ALL FROM merged_categories UNION ALL FROM merged_assignments UNION ALL FROM merged_scores
) USING (line_id)
