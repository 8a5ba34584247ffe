-- Import lines with their rounded amount and their unique key in a comparable form.
SELECT * EXCLUDE (amount_text),
       CASE WHEN regexp_full_match(amount_text, '-?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(amount_text AS DECIMAL(18, 2))
       END AS amount,
       list_transform(
           CASE target_table
               WHEN 'students' THEN [email]
               WHEN 'courses' THEN
                   [department, course_number, semester, TRY_CAST(course_year AS INT)::TEXT]
               WHEN 'enrollments' THEN [student_id::TEXT, course_id::TEXT]
               WHEN 'categories' THEN [course_id::TEXT, category_name]
               WHEN 'assignments' THEN [course_id::TEXT, assignment_name]
               WHEN 'scores' THEN [student_id::TEXT, assignment_id::TEXT]
           END, lambda part: lower(strip_accents(part))) AS unique_key
FROM (
    SELECT *,
           CASE target_table WHEN 'categories' THEN weight_percentage WHEN 'scores' THEN score
                WHEN 'assignments' THEN if(max_points = '', '100', max_points)
           END AS amount_text
    FROM ($known_lines)
)
