SELECT category_id, course_id,
       if(outcome = 'applied', 0, weight_percentage)::DECIMAL(5, 2) AS weight_percentage,
       if(outcome = 'applied', 'applied', 'untouched') AS outcome
FROM ($reweight_courses)
