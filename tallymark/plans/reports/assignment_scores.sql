SELECT assignment_id, student_id, score FROM scores ORDER BY assignment_id, student_id
