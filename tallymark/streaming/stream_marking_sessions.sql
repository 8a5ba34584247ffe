WITH gaps AS (
    SELECT assignment_id, entered_at,
           entered_at > lag(entered_at) OVER (PARTITION BY assignment_id ORDER BY entered_at)
               + INTERVAL 30 MINUTES AS after_gap
    FROM (SELECT DISTINCT * FROM score_entries WHERE assignment_id IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY assignment_id ORDER BY entered_at)
                  AS sitting
    FROM gaps
)
SELECT assignment_id, min(entered_at) AS first_entered, max(entered_at) AS last_entered,
       count(*) AS entry_count
FROM numbered
GROUP BY assignment_id, sitting
