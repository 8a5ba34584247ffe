SELECT assignment_id, student_id, last_name, score
FROM scores
JOIN students USING (student_id)
ORDER BY assignment_id, student_id
