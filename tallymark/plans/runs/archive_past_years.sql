WITH places AS (
    SELECT course_id, if(course_year = max(course_year) OVER (), 'live', course_year::VARCHAR) AS place
    FROM courses
),
enrolled AS (SELECT * FROM enrollments JOIN places USING (course_id)),
work AS (SELECT assignment_id, place FROM assignments JOIN places USING (course_id)),
marked AS (SELECT * FROM scores JOIN work USING (assignment_id))
SELECT place, 'courses' AS table_name, course_id AS row_id FROM places
UNION SELECT place, 'enrollments', enrollment_id FROM enrolled
UNION SELECT place, 'categories', category_id FROM categories JOIN places USING (course_id)
UNION SELECT place, 'assignments', assignment_id FROM work
UNION SELECT place, 'scores', score_id FROM marked
UNION SELECT 'live', 'students', student_id FROM students
UNION SELECT place, 'students', student_id FROM enrolled
UNION SELECT place, 'students', student_id FROM marked
