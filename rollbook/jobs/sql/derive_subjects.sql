-- The catalog, plus the timetable's subjects that it lacks.
SELECT *, false AS added FROM subjects
UNION ALL
SELECT subject_id, subject_id, department, semester, min(type), true
FROM timetable_slots
ANTI JOIN subjects USING (subject_id, semester, department)
WHERE subject_id IS NOT NULL
GROUP BY subject_id, department, semester
