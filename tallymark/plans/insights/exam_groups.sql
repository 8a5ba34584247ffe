WITH RECURSIVE links AS (
    SELECT unnest([course_a, course_b]) AS course_id, unnest([course_b, course_a]) AS neighbour
    FROM ($course_overlap)
),
reached AS (
    SELECT course_id, course_id AS origin FROM courses
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (course_id) WHERE origin < neighbour
)
SELECT course_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY course_id
