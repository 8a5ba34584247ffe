SELECT course_id, student_id, final_grade,
       count(*) OVER course AS class_size,
       rank() OVER (course ORDER BY final_grade DESC) AS class_rank,
       cume_dist() OVER (course ORDER BY final_grade) AS share_at_or_below
FROM ($stored_grades)
WINDOW course AS (PARTITION BY course_id)
