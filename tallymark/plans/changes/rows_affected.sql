SELECT assignment_id, count(score_id) AS matched_all, count(*) FILTER (changed) AS changed_all,
       count(*) FILTER (named) AS matched_by_name,
       count(*) FILTER (named AND least(score + 2, max_points) <> score) AS changed_by_name
FROM assignments
LEFT JOIN ($curve_scores) USING (assignment_id)
LEFT JOIN (SELECT *, contains(lower(strip_accents(last_name)), 'q') AS named FROM students)
    USING (student_id)
GROUP BY assignment_id
