WITH queues AS (
    SELECT score_id, count(*) AS hits,
           list((coalesce(points, 2) * 100)::BIGINT ORDER BY curve_id) AS shifts
    FROM scores
    JOIN students USING (student_id)
    JOIN (SELECT DISTINCT * FROM curve_requests) USING (assignment_id)
    WHERE name_contains IS NULL
       OR contains(lower(strip_accents(last_name)), lower(strip_accents(name_contains)))
    GROUP BY score_id
),
curved AS (
    SELECT score_id, hits,
           list_reduce(shifts,
                       lambda x, shift: least(greatest(x + shift, 0), (max_points * 100)::BIGINT),
                       (score * 100)::BIGINT) * 0.01 AS final
    FROM queues
    JOIN scores USING (score_id)
    JOIN assignments USING (assignment_id)
)
SELECT score_id, assignment_id, student_id, coalesce(final, s.score)::DECIMAL(7, 2) AS score,
       coalesce(hits, 0) AS hits, coalesce(final <> s.score, false) AS changed
FROM scores s
LEFT JOIN curved USING (score_id)
