SELECT category_id, course_id, new_course_id
FROM ($last_category_updates)
WHERE new_course_id <> course_id
