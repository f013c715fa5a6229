-- The papers whose latest attempt was failed or missed.
WITH latest AS (
    SELECT sbrn, semester, subject_id, upper(trim(status)) AS status, attempt AS last_attempt,
        count(*) OVER paper AS attempts,
        max(marks_obtained) FILTER (NOT isnan(marks_obtained)) OVER paper AS best_marks
    FROM result_subjects
    WINDOW paper AS (PARTITION BY sbrn, semester, subject_id)
    QUALIFY attempt = max(attempt) OVER paper
)
SELECT sbrn, l.semester, subject_id, s.department, status, last_attempt, attempts, best_marks
FROM latest l
LEFT JOIN students s USING (sbrn)
WHERE status IN ('FAIL', 'ABSENT')
