-- Grades, also in hundredths, with their course's year and lower-cased labels.
SELECT course_id, student_id, final_grade, (final_grade * 100)::BIGINT AS hundredths, course_year,
       lower(department) AS department, lower(course_number) AS course_number,
       lower(semester) AS semester
FROM ($stored_grades)
JOIN courses USING (course_id)
