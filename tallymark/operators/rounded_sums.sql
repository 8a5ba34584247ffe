-- Adds the fractions in terms(item, numerator, denominator), given in hundredths, over each
-- item's common denominator, with the exact total rounded half up.
SELECT item,
       CAST((2 * sum(numerator * (common // denominator)) + common) // (2 * common) AS BIGINT)
           * 0.01 AS total
FROM terms
JOIN (
    SELECT item, list_reduce(list(DISTINCT denominator::HUGEINT), lambda a, b: lcm(a, b)) AS common
    FROM terms
    GROUP BY item
) USING (item)
GROUP BY item, common
