SELECT course_id, student_id, score_count, final_grade
FROM ($current_grades)
JOIN (
    SELECT course_id, student_id, count(*) AS score_count
    FROM ($current_scores)
    JOIN assignments USING (assignment_id)
    GROUP BY ALL
) USING (course_id, student_id)
