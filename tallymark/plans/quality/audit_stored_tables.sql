WITH placed AS (
    SELECT s.*, a.course_id AS own_course, max_points, enrollment_id
    FROM scores s
    JOIN assignments a USING (assignment_id)
    LEFT JOIN enrollments e ON e.student_id = s.student_id AND e.course_id = a.course_id
)
SELECT if(total_weight > 100, 'weights_over_100', rule) AS rule, 'courses' AS table_name,
       course_id AS row_id,
       concat(category_count, ' categories weigh ', total_weight, ' in total') AS detail
FROM ($check_weight_totals) SEMI JOIN courses USING (course_id)
UNION ALL
SELECT 'null_value', 'scores', score_id,
       concat('names no course; its assignment is in course ', own_course)
FROM placed WHERE course_id IS NULL
UNION ALL
SELECT 'score_course_mismatch', 'scores', score_id,
       concat('names course ', course_id, ', not ', own_course)
FROM placed WHERE course_id <> own_course
UNION ALL
SELECT 'score_over_max', 'scores', score_id, concat('gives ', score, ' points out of ', max_points)
FROM placed WHERE score > max_points
UNION ALL
SELECT 'not_enrolled', 'scores', score_id,
       concat('student ', student_id, ' is not enrolled in course ', own_course)
FROM placed WHERE enrollment_id IS NULL
