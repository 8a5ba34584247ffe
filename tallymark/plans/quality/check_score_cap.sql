SELECT DISTINCT entry_id, assignment_id, score, max_points
FROM score_entries
JOIN assignments USING (assignment_id, course_id)
WHERE score > max_points
