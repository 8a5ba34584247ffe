SELECT course_id, count(*) AS graded, count(*) FILTER (gain > 0) AS raised,
       CAST(((sum(gain) * 200)::BIGINT + count(*)) // (2 * count(*)) * 0.01 AS DECIMAL(14, 2))
           AS mean_gain,
       max(gain)::DECIMAL(14, 2) AS max_gain, count(*) FILTER (moved) AS rank_changes
FROM (
    SELECT course_id, final_grade_with_drop - final_grade AS gain,
           rank() OVER (PARTITION BY course_id ORDER BY final_grade DESC)
               <> rank() OVER (PARTITION BY course_id ORDER BY final_grade_with_drop DESC) AS moved
    FROM ($stored_grades)
)
GROUP BY course_id
