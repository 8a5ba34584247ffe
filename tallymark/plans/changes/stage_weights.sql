SELECT * EXCLUDE (fault),
       coalesce(fault,
                if(change_id > min(change_id) OVER (PARTITION BY fault, course_id, category_id),
                   'duplicate_key', 'staged')) AS outcome
FROM (
    SELECT DISTINCT *,
           CASE WHEN course_id IS NULL OR category_id IS NULL OR new_weight_percentage IS NULL
                     THEN 'null_value'
                WHEN new_weight_percentage NOT BETWEEN 0 AND 100 THEN 'out_of_range'
           END AS fault
    FROM weight_changes
)
