-- The catalog, plus the legacy subjects that it lacks in each of their semesters.
SELECT *, false AS added FROM subjects
UNION ALL
SELECT s.subject_id, s.subject_name, s.department, m.semester, s.type, true
FROM legacy_rows s
JOIN legacy_rows m ON m.subject_id = s.subject_id
WHERE s.source_table = 'subjects' AND m.source_table = 'subject_semester_map'
    AND s.subject_name IS NOT NULL AND s.department IS NOT NULL AND m.semester IS NOT NULL
    AND NOT EXISTS (
        SELECT 1 FROM subjects c
        WHERE c.subject_id = s.subject_id AND c.semester = m.semester AND c.department = s.department
    )
QUALIFY row_number() OVER (PARTITION BY s.subject_id, m.semester, s.department ORDER BY s.row_id) = 1
