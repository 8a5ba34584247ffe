WITH graded AS (
    SELECT course_id, student_id FROM enrollments SEMI JOIN ($passing_categories) USING (course_id)
),
cells AS (
    SELECT g.course_id, student_id, weight_percentage, score, max_points,
           count(*) OVER (PARTITION BY student_id, category_id) AS in_category
    FROM graded g
    JOIN assignments USING (course_id)
    JOIN categories USING (category_id)
    LEFT JOIN scores USING (student_id, assignment_id)
),
terms AS (
    SELECT {'course_id': course_id, 'student_id': student_id, 'gap': gap} AS item,
           (weight_percentage * 100)::BIGINT * (coalesce(score, gap * max_points) * 100)::BIGINT
               AS numerator,
           (max_points * 100)::BIGINT * in_category AS denominator
    FROM (SELECT *, unnest([0, 1]) AS gap FROM cells)
),
bounds AS (
    SELECT item.course_id AS course_id, item.student_id AS student_id,
           min(total) AS lowest, max(total) AS highest
    FROM ($rounded_sums)
    GROUP BY ALL
),
counts AS (
    SELECT course_id, student_id, count(*) AS assigned, count(*) - count(score) AS missing
    FROM cells
    GROUP BY ALL
)
SELECT course_id, student_id, coalesce(assigned, 0) AS assigned, coalesce(missing, 0) AS missing,
       coalesce(lowest, 0)::DECIMAL(14, 2) AS grade_floor,
       coalesce(highest, 0)::DECIMAL(14, 2) AS grade_ceiling
FROM graded
LEFT JOIN counts USING (course_id, student_id)
LEFT JOIN bounds USING (course_id, student_id)
