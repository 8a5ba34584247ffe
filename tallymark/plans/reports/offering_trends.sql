SELECT *, lag(course_year) OVER history AS previous_year,
       (average_grade - lag(average_grade) OVER history)::DECIMAL(14, 2) AS grade_change
FROM (
    SELECT department, course_number, course_year, count(DISTINCT course_id) AS offerings,
           count(*) AS grade_count,
           CAST((2 * sum(hundredths)::BIGINT + count(*)) // (2 * count(*)) * 0.01 AS DECIMAL(14, 2))
               AS average_grade
    FROM ($offered_grades)
    GROUP BY ALL
)
WINDOW history AS (PARTITION BY department, course_number ORDER BY course_year)
