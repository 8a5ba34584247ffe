-- Both grades, in exact arithmetic, from graded_scores and graded_categories.
WITH ranked AS (
    SELECT a.course_id, s.student_id,
           (c.weight_percentage * 100)::BIGINT * (s.score * 100)::BIGINT AS numerator,
           (a.max_points * 100)::BIGINT AS cap,
           count(*) OVER category AS scored,
           row_number() OVER (category ORDER BY s.score / a.max_points) AS place
    FROM graded_scores s
    JOIN assignments a USING (assignment_id)
    JOIN graded_categories c USING (category_id)
    WINDOW category AS (PARTITION BY s.student_id, a.category_id)
),
terms AS (
    SELECT {'course_id': course_id, 'student_id': student_id, 'dropping': false} AS item,
           numerator, scored * cap AS denominator
    FROM ranked
    UNION ALL
    SELECT {'course_id': course_id, 'student_id': student_id, 'dropping': true},
           numerator, greatest(scored - 1, 1) * cap
    FROM ranked
    WHERE place > 1 OR scored = 1
)
SELECT item.course_id AS course_id, item.student_id AS student_id,
       (max(total) FILTER (NOT item.dropping))::DECIMAL(14, 2) AS final_grade,
       (max(total) FILTER (item.dropping))::DECIMAL(14, 2) AS final_grade_with_drop
FROM ($rounded_sums)
GROUP BY ALL
