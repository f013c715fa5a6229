-- The newest of the marks that differ only in spelling.
SELECT sbrn, lower(trim(a.subject_id)) AS subject_id, subject, lower(trim(a.semester)) AS semester,
    lower(trim(a.section)) AS section, class_date, attended, last_updated,
    count(*) OVER same AS copies, min(attended) OVER same <> max(attended) OVER same AS disagree
FROM attendance_daily a
WINDOW same AS (
    PARTITION BY sbrn, class_date, lower(trim(a.subject_id)), lower(trim(a.semester)), lower(trim(a.section)))
QUALIFY row_number() OVER (same ORDER BY last_updated DESC NULLS LAST, a.subject_id, a.semester, a.section) = 1
