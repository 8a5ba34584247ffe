SELECT score_id, assignment_id, s.student_id, a.course_id, score,
       CASE WHEN score > max_points THEN 'score_over_max'
            WHEN enrollment_id IS NULL THEN 'not_enrolled'
            WHEN s.course_id IS NULL THEN 'filled'
            WHEN s.course_id <> a.course_id THEN 'corrected'
            ELSE 'kept'
       END AS outcome
FROM scores s
JOIN assignments a USING (assignment_id)
LEFT JOIN enrollments e ON e.student_id = s.student_id AND e.course_id = a.course_id
