SELECT a.course_id, student_id, category_id, avg(100 * score / max_points) AS category_average
FROM scores
JOIN assignments a USING (assignment_id)
GROUP BY ALL
