SELECT course_id, student_id, category_id,
       avg(100 * score / max_points) AS category_average_after_drop
FROM ($ranked_scores)
WHERE score_rank > 1 OR assignment_count = 1
GROUP BY ALL
