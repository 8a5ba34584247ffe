SELECT category_id, course_id, category_name, new_weight AS weight_percentage,
       new_weight <> old_weight AS changed,
       (sum(new_weight) OVER (PARTITION BY course_id))::DECIMAL(14, 2) AS course_total
FROM (
    SELECT category_id, course_id, category_name, weight_percentage AS old_weight,
           CASE lower(strip_accents(category_name))
               WHEN 'participation' THEN 15 WHEN 'homework' THEN 25 WHEN 'tests' THEN 40
               WHEN 'projects' THEN 20 ELSE old_weight
           END::DECIMAL(5, 2) AS new_weight
    FROM categories
)
