WITH marks AS (
    SELECT s.student_id, assignment_id, a.course_id, score, max_points
    FROM scores s JOIN assignments a USING (assignment_id)
),
starting AS (
    SELECT 'strict' AS profile, student_id, assignment_id, score AS stored
    FROM marks SEMI JOIN enrollments USING (student_id, course_id)
    WHERE score <= max_points
    UNION ALL
    SELECT 'flat', student_id, assignment_id, score FROM marks WHERE greatest(score, max_points) <= 100
),
offered AS (
    SELECT 'strict' AS profile, * EXCLUDE (fault) FROM ($screened_entries) WHERE fault IS NULL
    UNION
    SELECT 'flat', * FROM score_entries
    WHERE score BETWEEN 0 AND 100 AND student_id IN (SELECT student_id FROM students)
      AND assignment_id IN (SELECT assignment_id FROM assignments WHERE max_points <= 100)
),
judged AS (
    SELECT *, stored IS NOT NULL OR count(*) FILTER (kind = 'insert') OVER (
        PARTITION BY profile, student_id, assignment_id ORDER BY entered_at, entry_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 AS is_scored
    FROM offered LEFT JOIN starting USING (profile, student_id, assignment_id)
),
winners AS (
    SELECT profile, student_id, assignment_id, score, entry_id
    FROM judged
    WHERE kind = if(is_scored, 'update', 'insert')
    QUALIFY row_number() OVER (
        PARTITION BY profile, student_id, assignment_id ORDER BY entered_at DESC, entry_id DESC) = 1
),
entered AS (
    SELECT profile, student_id, assignment_id, coalesce(score, stored) AS points, entry_id,
           profile = 'strict' AND bool_or(least(points + 2, 100) > max_points)
               OVER (PARTITION BY profile, assignment_id) AS curve_refused
    FROM starting
    FULL JOIN winners USING (profile, student_id, assignment_id)
    JOIN assignments USING (assignment_id)
)
SELECT profile, student_id, assignment_id,
       if(curve_refused, points, least(points + 2, 100))::DECIMAL(7, 2) AS score, entry_id,
       curve_refused
FROM entered
