SELECT course_id, student_id, course_year, final_grade,
       50 * ((rank() OVER by_grade - 1) / count(*) OVER (PARTITION BY course_year)
             + cume_dist() OVER by_grade) AS year_percentile
FROM ($offered_grades)
WINDOW by_grade AS (PARTITION BY course_year ORDER BY final_grade)
