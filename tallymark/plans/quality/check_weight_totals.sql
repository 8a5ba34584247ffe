SELECT course_id, if(count(category_id) = 0, 'no_categories', 'weights_not_100') AS rule,
       count(category_id) AS category_count,
       coalesce(sum(weight_percentage), 0)::DECIMAL(14, 2) AS total_weight
FROM (SELECT course_id FROM courses UNION SELECT course_id FROM assignment_requests)
LEFT JOIN categories USING (course_id)
WHERE course_id IS NOT NULL
GROUP BY course_id
HAVING total_weight <> 100
