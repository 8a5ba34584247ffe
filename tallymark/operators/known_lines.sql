-- Each import line of a known table once, with its own id.
SELECT DISTINCT *,
       CASE target_table WHEN 'students' THEN student_id WHEN 'courses' THEN course_id
            WHEN 'enrollments' THEN enrollment_id WHEN 'categories' THEN category_id
            WHEN 'assignments' THEN assignment_id WHEN 'scores' THEN score_id
       END AS row_id
FROM import_rows
WHERE target_table IN ('students', 'courses', 'enrollments', 'categories', 'assignments', 'scores')
