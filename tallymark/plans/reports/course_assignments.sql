SELECT * FROM assignments ORDER BY course_id, assignment_id
