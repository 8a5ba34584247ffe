-- Both grades of the stored scores, in the courses that pass the gate.
WITH graded_scores AS (SELECT * FROM scores), graded_categories AS ($passing_categories)
SELECT * FROM ($exact_grades)
