WITH lines AS ($known_lines)
SELECT line_id, target_table, 'student_id' AS column_name, student_id AS missing_id
FROM lines
ANTI JOIN (SELECT student_id FROM lines WHERE target_table = 'students') USING (student_id)
WHERE target_table = 'enrollments' AND student_id IS NOT NULL
UNION ALL
SELECT line_id, target_table, 'course_id', course_id
FROM lines
ANTI JOIN (SELECT course_id FROM lines WHERE target_table = 'courses') USING (course_id)
WHERE target_table IN ('enrollments', 'categories', 'assignments') AND course_id IS NOT NULL
