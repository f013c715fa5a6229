-- The students' departments in text order.
SELECT department, row_number() OVER (ORDER BY department) AS position
FROM (SELECT DISTINCT department FROM students WHERE department IS NOT NULL)
