-- One nested report per student and semester.
WITH latest AS (
    SELECT * FROM result_subjects QUALIFY attempt = max(attempt) OVER (PARTITION BY sbrn, semester, subject_id)
), terms AS (
    SELECT sbrn, semester,
        list(struct_pack(subject_id, attempt, marks_obtained, max_marks, grade) ORDER BY subject_id) AS papers
    FROM latest
    GROUP BY ALL
), totals AS (
    SELECT * FROM results_semester QUALIFY attempt = max(attempt) OVER (PARTITION BY sbrn, semester)
), counts AS (
    SELECT sbrn, lower(trim(semester)) AS term, count(*) AS marks, count(*) FILTER (attended = 1) AS present
    FROM attendance_daily
    GROUP BY ALL
)
SELECT t.sbrn, t.semester, s.name, s.department, t.papers, r.result_status, r.sgpa,
    coalesce(c.marks, 0) AS marks, coalesce(c.present, 0) AS present
FROM terms t
JOIN students s ON s.sbrn = t.sbrn AND s.is_deleted IS DISTINCT FROM 1
LEFT JOIN totals r ON r.sbrn = t.sbrn AND r.semester = t.semester
LEFT JOIN counts c ON c.sbrn = t.sbrn AND c.term = lower(trim(t.semester))
