SELECT course_id, course_name, student_id, first_name, last_name, email,
       row_number() OVER (
           PARTITION BY course_id
           ORDER BY lower(strip_accents(last_name)) COLLATE en,
                    lower(strip_accents(first_name)) COLLATE en, student_id) AS sort_position
FROM enrollments
JOIN courses USING (course_id)
JOIN students USING (student_id)
