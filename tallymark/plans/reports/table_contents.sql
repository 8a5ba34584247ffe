SELECT 'students' AS table_name, student_id AS row_id,
       concat_ws('|', student_id, first_name, last_name, email) AS row_text
FROM students
UNION ALL
SELECT 'courses', course_id,
       concat_ws('|', course_id, department, course_number, course_name, semester, course_year)
FROM courses
UNION ALL
SELECT 'enrollments', enrollment_id, concat_ws('|', enrollment_id, student_id, course_id)
FROM enrollments
UNION ALL
SELECT 'categories', category_id,
       concat_ws('|', category_id, course_id, category_name, weight_percentage)
FROM categories
UNION ALL
SELECT 'assignments', assignment_id,
       concat_ws('|', assignment_id, course_id, category_id, assignment_name, max_points,
                 coalesce(due_date::TEXT, ''))
FROM assignments
UNION ALL
SELECT 'scores', score_id,
       concat_ws('|', score_id, assignment_id, student_id, coalesce(course_id::TEXT, ''), score)
FROM scores
