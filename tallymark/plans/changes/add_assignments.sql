WITH accepted AS (
    SELECT r.*
    FROM ($apply_defaults) r
    SEMI JOIN ($passing_categories) c ON c.course_id = r.course_id AND c.category_id = r.category_id
    ANTI JOIN assignments a
        ON a.course_id = r.course_id
       AND lower(strip_accents(a.assignment_name)) = lower(strip_accents(r.assignment_name))
    WHERE length(assignment_name) <= 100 AND max_points > 0
      AND (due_date_text IS NULL OR due_date IS NOT NULL)
    QUALIFY request_id
        = min(request_id) OVER (PARTITION BY course_id, lower(strip_accents(assignment_name)))
)
SELECT *, NULL::BIGINT AS request_id FROM assignments
UNION ALL
SELECT (SELECT coalesce(max(assignment_id), 0) FROM assignments)
           + row_number() OVER (ORDER BY request_id),
       course_id, category_id, assignment_name, max_points, due_date, request_id
FROM accepted
