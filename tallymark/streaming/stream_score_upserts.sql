SELECT student_id, assignment_id, score, entry_id FROM ($current_scores)
