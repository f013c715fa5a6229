-- Monthly turnout with subtotals.
WITH placed AS (
    SELECT date_trunc('month', class_date)::DATE AS month_start, lower(trim(s.department)) AS department,
        lower(trim(a.semester)) AS semester, lower(trim(subject_id)) AS subject_id, sbrn, attended
    FROM attendance_daily a
    JOIN students s USING (sbrn)
    WHERE s.department IS NOT NULL
)
SELECT month_start,
    CASE grouping(department, semester, subject_id)
        WHEN 0 THEN 'subject' WHEN 1 THEN 'semester' WHEN 3 THEN 'department' ELSE 'total'
    END AS level,
    department, semester, subject_id, count(*) AS marks, count(*) FILTER (attended = 1) AS present,
    count(DISTINCT sbrn) AS student_count
FROM placed
GROUP BY month_start, ROLLUP (department, semester, subject_id)
