WITH graded_categories AS ($reweight_by_name),
graded_scores AS (
    SELECT student_id, assignment_id,
           if(contains(lower(strip_accents(last_name)), 'q'), least(score + 2, 100), score) AS score
    FROM ($curve_scores_fixed_cap)
    JOIN students USING (student_id)
)
SELECT course_id, student_id, first_name, last_name, final_grade, final_grade_with_drop
FROM ($exact_grades)
JOIN students USING (student_id)
