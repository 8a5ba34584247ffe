WITH spreads AS (
    SELECT assignment_id,
           quantile_cont(score::DOUBLE, 0.25)::DECIMAL(9, 4) AS lower_quartile,
           quantile_cont(score::DOUBLE, 0.75)::DECIMAL(9, 4) AS upper_quartile,
           1.5 * (upper_quartile - lower_quartile) AS reach
    FROM scores
    GROUP BY assignment_id
    HAVING count(*) >= 10
)
SELECT score_id, assignment_id, student_id, score, lower_quartile, upper_quartile,
       if(score < lower_quartile, 'low', 'high') AS side
FROM scores
JOIN spreads USING (assignment_id)
WHERE score NOT BETWEEN lower_quartile - reach AND upper_quartile + reach
