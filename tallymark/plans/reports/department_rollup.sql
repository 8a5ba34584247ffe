SELECT (3 - bit_count(grouping(department, course_year, semester)))::INT AS rollup_level,
       department, course_year, semester,
       count(DISTINCT course_id) AS courses_graded, count(DISTINCT student_id) AS students_graded,
       count(*) AS grade_count,
       CAST((2 * sum(hundredths)::BIGINT + count(*)) // (2 * count(*)) * 0.01 AS DECIMAL(14, 2))
           AS average_grade
FROM ($offered_grades)
GROUP BY ROLLUP (department, course_year, semester)
HAVING count(*) > 0
