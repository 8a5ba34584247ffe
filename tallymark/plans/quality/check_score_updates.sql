SELECT score_id, assignment_id, student_id, e.course_id, e.score,
       CASE WHEN e.course_id <> a.course_id THEN 'score_course_mismatch'
            WHEN e.score > max_points THEN 'score_over_max'
            WHEN e.score < 0 THEN 'out_of_range'
       END AS rule
FROM (
    SELECT * FROM score_entries
    WHERE kind = 'update' AND course_id IS NOT NULL AND score IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY student_id, assignment_id ORDER BY entered_at DESC, entry_id DESC) = 1
) e
JOIN scores s USING (student_id, assignment_id)
JOIN assignments a USING (assignment_id)
WHERE rule IS NOT NULL AND (e.score <> s.score OR e.course_id IS DISTINCT FROM s.course_id)
