SELECT assignment_id, assignment_name,
       CAST(((sum(score) * 200)::BIGINT + count(*)) // (2 * count(*)) * 0.01 AS DECIMAL(7, 2))
           AS average_score,
       max(score) AS highest_score, min(score) AS lowest_score
FROM assignments
JOIN scores USING (assignment_id)
GROUP BY ALL
