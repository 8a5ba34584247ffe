SELECT e.course_id, course_name, student_id, first_name, last_name, assignment_id,
       assignment_name, category_name, score,
       row_number() OVER (
           PARTITION BY e.course_id
           ORDER BY lower(strip_accents(last_name)) COLLATE en,
                    lower(strip_accents(first_name)) COLLATE en, assignment_id, student_id)
           AS sort_position
FROM enrollments e
JOIN courses USING (course_id)
JOIN students USING (student_id)
JOIN assignments USING (course_id)
JOIN categories USING (category_id)
LEFT JOIN scores USING (student_id, assignment_id)
