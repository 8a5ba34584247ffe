-- The outcome and merged id of the offered lines, given the ids that are taken.
SELECT line_id, row_id, amount,
       if(holder IS NULL, coalesce(refusal::TEXT, 'inserted'), 'matched') AS outcome,
       if(outcome = 'inserted',
          (SELECT coalesce(max(id), 0) FROM taken)
              + row_number() OVER (PARTITION BY outcome ORDER BY line_id),
          holder) AS merged_id
FROM offered
