WITH marks AS (
    SELECT a.course_id, student_id, category_id, due_date, weight_percentage, score, max_points
    FROM scores
    JOIN assignments a USING (assignment_id)
    JOIN ($passing_categories) USING (category_id)
),
terms AS (
    SELECT {'course_id': course_id, 'student_id': student_id, 'due_date': d.due_date} AS item,
           (weight_percentage * 100)::BIGINT * (score * 100)::BIGINT AS numerator,
           (max_points * 100)::BIGINT
               * count(*) OVER (PARTITION BY student_id, category_id, d.due_date) AS denominator
    FROM (SELECT DISTINCT course_id, student_id, due_date FROM marks WHERE due_date IS NOT NULL) d
    JOIN marks m USING (course_id, student_id)
    WHERE m.due_date IS NULL OR m.due_date <= d.due_date
)
SELECT unnest(item), scores_so_far, total::DECIMAL(14, 2) AS grade_so_far
FROM ($rounded_sums)
JOIN (SELECT item, count(*) AS scores_so_far FROM terms GROUP BY item) USING (item)
