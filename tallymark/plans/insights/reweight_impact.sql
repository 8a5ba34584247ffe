WITH graded_scores AS (SELECT * FROM scores),
graded_categories AS (SELECT * FROM ($reweight_courses) WHERE outcome = 'applied')
SELECT course_id, student_id, stored.final_grade AS old_grade, proposed.final_grade AS new_grade,
       (new_grade - old_grade)::DECIMAL(14, 2) AS grade_change
FROM ($exact_grades) proposed
LEFT JOIN ($stored_grades) stored USING (course_id, student_id)
