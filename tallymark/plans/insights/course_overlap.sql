WITH taken AS (
    SELECT student_id, course_id, course_year, lower(semester) AS semester,
           count(*) OVER (PARTITION BY course_id) AS size
    FROM enrollments
    JOIN courses USING (course_id)
),
conflicts AS (
    SELECT a.course_id AS course_a, b.course_id AS course_b, count(*) AS shared_students,
           count(*) / (any_value(a.size) + any_value(b.size) - count(*)) AS overlap_share
    FROM taken a
    JOIN taken b USING (student_id, course_year, semester)
    WHERE a.course_id < b.course_id
    GROUP BY ALL
),
deadlines AS (SELECT DISTINCT course_id, due_date FROM assignments)
SELECT c.*, count(b.due_date) AS clashing_dates
FROM conflicts c
LEFT JOIN deadlines a ON a.course_id = course_a
LEFT JOIN deadlines b ON b.course_id = course_b AND b.due_date = a.due_date
GROUP BY ALL
