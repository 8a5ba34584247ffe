WITH cells AS (
    UNPIVOT (SELECT * EXCLUDE (row_id, student_id, course_id, enrollment_id, category_id,
                               assignment_id, score_id) FROM ($known_lines))
    ON COLUMNS(* EXCLUDE (line_id, target_table)) INTO NAME column_name VALUE text
),
declared (target_table, column_name, kind, bound) AS (
    VALUES ('students', 'first_name', 'text', 50), ('students', 'last_name', 'text', 50),
           ('students', 'email', 'text', 100), ('courses', 'department', 'text', 10),
           ('courses', 'course_number', 'text', 10), ('courses', 'course_name', 'text', 100),
           ('courses', 'semester', 'text', 20), ('courses', 'course_year', 'year', NULL),
           ('categories', 'category_name', 'text', 50),
           ('categories', 'weight_percentage', 'amount', 1000),
           ('assignments', 'assignment_name', 'text', 100),
           ('assignments', 'max_points', 'amount', 100000),
           ('assignments', 'due_date', 'date', NULL), ('scores', 'score', 'amount', 100000)
)
SELECT line_id, target_table, column_name,
       CASE WHEN text = '' AND column_name IN ('max_points', 'due_date') THEN NULL
            WHEN kind = 'text' AND length(text) > bound THEN 'too_long'
            WHEN kind = 'year' AND NOT regexp_full_match(text, '-?[0-9]+') THEN 'not_a_number'
            WHEN kind = 'year' AND TRY_CAST(text AS INT) IS NULL THEN 'overflow'
            WHEN kind = 'amount' AND NOT regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')
                 THEN 'not_a_number'
            WHEN kind = 'amount' AND coalesce(abs(TRY_CAST(text AS DECIMAL(18, 2))) >= bound, true)
                 THEN 'overflow'
            WHEN kind = 'date' AND NOT (regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                        AND text >= '0001' AND TRY_CAST(text AS DATE) IS NOT NULL)
                 THEN 'bad_date'
       END AS problem
FROM cells
JOIN declared USING (target_table, column_name)
WHERE problem IS NOT NULL
