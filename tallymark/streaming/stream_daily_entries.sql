SELECT course_id, make_timestamp(epoch_us(entered_at))::DATE AS entry_day,
       count(*) FILTER (NOT overdue) AS on_time,
       count(*) FILTER (NOT overdue AND kind = 'update') AS corrections,
       count(*) FILTER (overdue) AS too_late
FROM (
    SELECT DISTINCT *, received_at > entered_at + INTERVAL 168 HOURS AS overdue FROM score_entries
)
WHERE course_id IS NOT NULL
GROUP BY ALL
