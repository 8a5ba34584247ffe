SELECT score_id, assignment_id, student_id, least(s.score + 2, 100)::DECIMAL(7, 2) AS score,
       s.score <> 100 AS changed
FROM scores s
