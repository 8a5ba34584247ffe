-- The categories of the courses whose weights total exactly 100.
SELECT * FROM categories QUALIFY sum(weight_percentage) OVER (PARTITION BY course_id) = 100
