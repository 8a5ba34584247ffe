SELECT department, course_year,
       (row_number() OVER (
           PARTITION BY department, course_year
           ORDER BY average_grade DESC, courses_graded DESC, student_id))::INT AS top_rank,
       student_id, courses_graded, average_grade
FROM (
    SELECT department, course_year, student_id, count(*) AS courses_graded,
           CAST((2 * sum(hundredths)::BIGINT + count(*)) // (2 * count(*)) * 0.01 AS DECIMAL(14, 2))
               AS average_grade
    FROM ($offered_grades)
    GROUP BY ALL
)
QUALIFY top_rank <= 10
