SELECT score_id, s.assignment_id, s.student_id, last_name, if(named, c.score, s.score) AS score,
       named AND c.changed AS changed
FROM scores s
JOIN (SELECT *, contains(lower(strip_accents(last_name)), 'q') AS named FROM students)
    USING (student_id)
JOIN ($curve_scores) c USING (score_id)
