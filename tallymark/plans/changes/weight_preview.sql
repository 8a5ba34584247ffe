SELECT course_id, count(*) AS rows_supplied,
       sum(new_weight_percentage)::DECIMAL(14, 2) AS supplied_total_weight
FROM (SELECT DISTINCT * FROM weight_changes)
GROUP BY course_id
