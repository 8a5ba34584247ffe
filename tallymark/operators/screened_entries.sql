-- Each score entry once, with the first strict rule that it breaks on its own.
SELECT e.*,
       CASE WHEN e.assignment_id IS NULL OR e.student_id IS NULL OR e.course_id IS NULL
                 OR e.score IS NULL THEN 'null_value'
            WHEN a.assignment_id IS NULL THEN 'score_course_mismatch'
            WHEN e.score > a.max_points THEN 'score_over_max'
            WHEN e.score < 0 THEN 'out_of_range'
            WHEN n.enrollment_id IS NULL THEN 'not_enrolled'
       END AS fault
FROM (SELECT DISTINCT * FROM score_entries) e
LEFT JOIN assignments a ON a.assignment_id = e.assignment_id AND a.course_id = e.course_id
LEFT JOIN enrollments n ON n.student_id = e.student_id AND n.course_id = e.course_id
