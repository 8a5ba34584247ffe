SELECT DISTINCT request_id, course_id, category_id, assignment_name,
       coalesce(max_points, 100)::DECIMAL(7, 2) AS max_points,
       CASE WHEN regexp_full_match(r.due_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 AND r.due_date >= '0001'
            THEN TRY_CAST(r.due_date AS DATE)
       END AS due_date,
       r.due_date AS due_date_text
FROM assignment_requests r
