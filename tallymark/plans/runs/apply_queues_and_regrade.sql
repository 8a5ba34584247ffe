WITH edited AS ($replayed_edits),
entered AS ($current_scores),
queues AS (
    SELECT student_id, assignment_id,
           list((coalesce(points, 2) * 100)::BIGINT ORDER BY curve_id) AS shifts
    FROM entered
    JOIN students USING (student_id)
    JOIN (SELECT DISTINCT * FROM curve_requests) USING (assignment_id)
    WHERE name_contains IS NULL
       OR contains(lower(strip_accents(last_name)), lower(strip_accents(name_contains)))
    GROUP BY ALL
),
graded_scores AS (
    SELECT student_id, assignment_id,
           list_reduce(coalesce(shifts, []),
                       lambda x, shift: least(greatest(x + shift, 0), (max_points * 100)::BIGINT),
                       (score * 100)::BIGINT) * 0.01 AS score
    FROM entered
    JOIN assignments USING (assignment_id)
    LEFT JOIN queues USING (student_id, assignment_id)
),
graded_categories AS (
    SELECT category_id, weights[list_position(ids, category_id)] AS weight_percentage
    FROM categories JOIN edited USING (course_id)
)
SELECT course_id, student_id, list_sum(weights)::DECIMAL(14, 2) AS total_weight,
       if(total_weight = 100, final_grade, NULL) AS final_grade
FROM ($exact_grades) JOIN edited USING (course_id)
