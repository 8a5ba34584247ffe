SELECT student_id, course_year, n AS courses_graded,
       CAST((2 * total + n) // (2 * n) * 0.01 AS DECIMAL(14, 2)) AS year_average,
       CAST(((2 * sum(total) OVER record + sum(n) OVER record) // (2 * sum(n) OVER record))::BIGINT
            * 0.01 AS DECIMAL(14, 2)) AS cumulative_average
FROM (
    SELECT student_id, course_year, count(*) AS n, sum(hundredths)::BIGINT AS total
    FROM ($offered_grades)
    GROUP BY ALL
)
WINDOW record AS (PARTITION BY student_id ORDER BY course_year)
