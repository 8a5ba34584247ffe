WITH marks AS (
    SELECT a.course_id, student_id, assignment_id, score / max_points AS ratio
    FROM scores
    JOIN assignments a USING (assignment_id)
),
paired AS (
    SELECT own.assignment_id, course_id, student_id, own.ratio AS x, avg(other.ratio) AS y
    FROM marks own
    JOIN marks other USING (course_id, student_id)
    WHERE other.assignment_id <> own.assignment_id
    GROUP BY ALL
)
SELECT assignment_id, course_id, count(*) AS pairs,
       CASE WHEN count(*) >= 3 AND least(stddev_pop(x), stddev_pop(y)) >= 0.000001
            THEN round(corr(x, y), 6)
       END AS discrimination
FROM paired
GROUP BY ALL
