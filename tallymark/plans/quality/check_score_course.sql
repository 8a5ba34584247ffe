SELECT DISTINCT entry_id, assignment_id, course_id
FROM score_entries
ANTI JOIN assignments USING (assignment_id, course_id)
WHERE assignment_id IS NOT NULL AND course_id IS NOT NULL
