-- Stored students, plus the first legacy row of every other student number.
SELECT * FROM students
UNION ALL BY NAME
SELECT sbrn, name, department, semester, section, 'REGULAR' AS academic_status,
    TIMESTAMP '2024-03-01' AS last_updated, 1 AS version, 0 AS sync_pending, 0 AS is_deleted, 0 AS status_locked
FROM legacy_rows
WHERE source_table = 'students' AND sbrn IS NOT NULL AND sbrn NOT IN (SELECT sbrn FROM students)
QUALIFY row_number() OVER (PARTITION BY sbrn ORDER BY row_id) = 1
