SELECT a.course_id, student_id, assignment_id,
       weight_percentage / count(*) OVER (PARTITION BY student_id, category_id) AS effective_weight,
       effective_weight * score / max_points AS grade_points
FROM scores
JOIN assignments a USING (assignment_id)
JOIN ($passing_categories) USING (category_id)
