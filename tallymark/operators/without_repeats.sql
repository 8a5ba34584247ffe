-- The lines of candidates, refusing those whose id or unique key an earlier sound line holds.
SELECT * REPLACE (
    coalesce(fault, CASE WHEN line_id > min(line_id) OVER (PARTITION BY fault, row_id)
                           OR line_id > min(line_id) OVER (PARTITION BY fault, unique_key)
                         THEN 'duplicate_key' END) AS fault)
FROM candidates
