WITH lines AS (SELECT * FROM ($known_lines) WHERE course_id IS NOT NULL)
SELECT line_id, target_table, 'category_course_mismatch' AS rule, course_id
FROM lines
ANTI JOIN (FROM lines WHERE target_table = 'categories') USING (course_id, category_id)
WHERE target_table = 'assignments' AND category_id IS NOT NULL
UNION ALL
SELECT line_id, target_table, 'not_enrolled', course_id
FROM lines
ANTI JOIN (FROM lines WHERE target_table = 'enrollments') USING (course_id, student_id)
WHERE target_table = 'scores' AND student_id IS NOT NULL
UNION ALL
SELECT line_id, target_table, 'score_course_mismatch', course_id
FROM lines
ANTI JOIN (FROM lines WHERE target_table = 'assignments') USING (course_id, assignment_id)
WHERE target_table = 'scores' AND assignment_id IS NOT NULL
