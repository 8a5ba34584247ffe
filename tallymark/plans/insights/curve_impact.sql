SELECT assignment_id, b.course_id, count(*) AS students_scored,
       count(*) FILTER (changed) AS scores_changed, avg(grade) AS mean_grade_before,
       avg(grade - grade_points + effective_weight * score / max_points) AS mean_grade_after
FROM (
    SELECT *, sum(grade_points) OVER (PARTITION BY course_id, student_id) AS grade
    FROM ($grade_breakdown)
) b
JOIN ($curve_scores) USING (student_id, assignment_id)
JOIN assignments USING (assignment_id)
GROUP BY ALL
