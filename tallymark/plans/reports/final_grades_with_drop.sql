SELECT course_id, student_id, first_name, last_name, final_grade_with_drop
FROM ($stored_grades)
JOIN students USING (student_id)
