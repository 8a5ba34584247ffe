SELECT course_id, category_name, weight_percentage FROM categories ORDER BY course_id, category_id
