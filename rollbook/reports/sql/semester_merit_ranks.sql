-- First-attempt results ranked overall and by department.
-- Parquet statistics leave out NaN and let DuckDB skip numeric tests, so it is recognised by its text.
SELECT sbrn, r.semester, lower(trim(s.department)) AS department, percentage,
    rank() OVER (PARTITION BY r.semester ORDER BY percentage DESC) AS overall_rank,
    rank() OVER (PARTITION BY r.semester, lower(trim(s.department)) ORDER BY percentage DESC) AS department_rank,
    count(*) OVER (PARTITION BY r.semester) AS candidates
FROM results_semester r
JOIN students s USING (sbrn)
WHERE attempt = 1 AND percentage BETWEEN 0 AND 100 AND percentage::VARCHAR NOT LIKE '%nan'
    AND s.department IS NOT NULL AND s.is_deleted IS DISTINCT FROM 1
