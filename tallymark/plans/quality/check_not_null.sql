SELECT line_id, target_table, cell.key AS column_name
FROM (
    SELECT line_id, target_table,
           unnest(map_entries(CASE target_table
               WHEN 'students' THEN
                   MAP {'first_name': first_name, 'last_name': last_name, 'email': email}
               WHEN 'courses' THEN
                   MAP {'department': department, 'course_number': course_number,
                        'course_name': course_name, 'semester': semester,
                        'course_year': course_year}
               WHEN 'enrollments' THEN
                   MAP {'student_id': student_id::TEXT, 'course_id': course_id::TEXT}
               WHEN 'categories' THEN
                   MAP {'course_id': course_id::TEXT, 'category_name': category_name,
                        'weight_percentage': weight_percentage}
               WHEN 'assignments' THEN
                   MAP {'course_id': course_id::TEXT, 'category_id': category_id::TEXT,
                        'assignment_name': assignment_name, 'max_points': max_points}
               WHEN 'scores' THEN
                   MAP {'assignment_id': assignment_id::TEXT, 'student_id': student_id::TEXT,
                        'course_id': course_id::TEXT, 'score': score}
           END)) AS cell
    FROM ($known_lines)
)
WHERE cell.value IS NULL
