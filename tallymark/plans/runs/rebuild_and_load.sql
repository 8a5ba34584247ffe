WITH $strict_lines
SELECT * REPLACE (amount::DECIMAL(7, 2) AS amount) FROM ($line_outcomes)
