SELECT e.course_id, student_id, count(assignment_id) AS cell_count,
       string_agg(coalesce(score::TEXT, ''), ',' ORDER BY assignment_id) AS score_cells
FROM enrollments e
LEFT JOIN assignments USING (course_id)
LEFT JOIN scores USING (student_id, assignment_id)
GROUP BY ALL
