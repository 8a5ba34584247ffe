SELECT course_id, student_id, earlier.final_grade AS old_grade, later.final_grade AS new_grade
FROM ($current_grades) later
SEMI JOIN (SELECT * FROM ($screened_entries) WHERE fault IS NULL) USING (course_id, student_id)
LEFT JOIN ($stored_grades) earlier USING (course_id, student_id)
