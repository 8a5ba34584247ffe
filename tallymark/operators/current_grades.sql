-- Both grades after all valid entries, in the courses that pass the gate.
WITH graded_scores AS ($current_scores), graded_categories AS ($passing_categories)
SELECT * FROM ($exact_grades)
