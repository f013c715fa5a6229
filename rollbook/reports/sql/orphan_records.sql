-- What is left of missing and soft-deleted students.
WITH traces AS (
    SELECT sbrn, 'mark' AS kind, class_date FROM attendance_daily
    UNION ALL SELECT sbrn, 'paper', NULL FROM result_subjects
    UNION ALL SELECT sbrn, 'total', NULL FROM results_semester
)
SELECT t.sbrn, CASE WHEN s.sbrn IS NULL THEN 'missing' ELSE 'soft_deleted' END AS state,
    count(*) FILTER (kind = 'mark') AS marks, count(*) FILTER (kind = 'paper') AS subject_results,
    count(*) FILTER (kind = 'total') AS semester_results, max(class_date) AS last_class_date
FROM traces t
LEFT JOIN students s ON s.sbrn = t.sbrn
WHERE s.sbrn IS NULL OR s.is_deleted = 1
GROUP BY 1, 2
