WITH offered AS (
    SELECT 'scores' AS table_name, score_id AS row_id, student_id, assignment_id, score FROM scores
    UNION
    SELECT 'score_entries', entry_id, student_id, assignment_id, score FROM score_entries
)
SELECT table_name, row_id, 'score_range' AS rule FROM offered WHERE score NOT BETWEEN 0 AND 100
UNION ALL
SELECT table_name, row_id, 'no_such_student'
FROM offered ANTI JOIN students USING (student_id)
WHERE student_id IS NOT NULL
UNION ALL
SELECT table_name, row_id, 'no_such_assignment'
FROM offered ANTI JOIN assignments USING (assignment_id)
WHERE assignment_id IS NOT NULL
UNION ALL
SELECT 'assignments', assignment_id, 'max_points_range'
FROM assignments
WHERE max_points <= 0 OR max_points > 100
