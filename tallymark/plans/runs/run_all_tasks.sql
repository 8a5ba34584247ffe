WITH graded_categories AS (
    SELECT * FROM ($reweight_courses)
    QUALIFY sum(weight_percentage) OVER (PARTITION BY course_id) = 100
),
graded_scores AS (
    SELECT student_id, assignment_id,
           if(contains(lower(strip_accents(last_name)), 'q'), least(score + 2, max_points), score)
               AS score
    FROM ($curve_scores)
    JOIN assignments USING (assignment_id)
    JOIN students USING (student_id)
)
SELECT course_id, student_id, first_name, last_name, final_grade, final_grade_with_drop
FROM ($exact_grades)
JOIN students USING (student_id)
