SELECT score_id, assignment_id, student_id, least(s.score + 2, max_points)::DECIMAL(7, 2) AS score,
       least(s.score + 2, max_points) <> s.score AS changed
FROM scores s
JOIN assignments USING (assignment_id)
