WITH counts AS (
    SELECT a.assignment_id, a.course_id, count(e.enrollment_id) AS scored,
           count(s.score_id) - count(e.enrollment_id) AS unenrolled_scores
    FROM assignments a
    LEFT JOIN scores s USING (assignment_id)
    LEFT JOIN enrollments e ON e.student_id = s.student_id AND e.course_id = a.course_id
    GROUP BY ALL
)
SELECT assignment_id, course_id, coalesce(size, 0) AS enrolled, scored, unenrolled_scores,
       scored / size AS share_scored
FROM counts
LEFT JOIN (SELECT course_id, count(*) AS size FROM enrollments GROUP BY ALL) USING (course_id)
