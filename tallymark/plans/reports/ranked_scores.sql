SELECT a.course_id, student_id, category_id, assignment_id, score, max_points,
       row_number() OVER (
           category
           ORDER BY (score * 100)::HUGEINT * 1000000000000000000 // (max_points * 100)::HUGEINT,
                    assignment_id) AS score_rank,
       count(*) OVER category AS assignment_count
FROM scores
JOIN assignments a USING (assignment_id)
WINDOW category AS (PARTITION BY student_id, category_id)
