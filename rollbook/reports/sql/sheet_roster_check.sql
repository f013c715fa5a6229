-- Every sheet against its roster.
WITH sheets AS (
    SELECT DISTINCT * FROM attendance_sheets
), mentions AS (
    SELECT h.sheet_id, s.sbrn, 1 AS enrolled, 0 AS entries
    FROM sheets h
    JOIN students s ON lower(coalesce(s.department, '')) = lower(h.department)
        AND lower(coalesce(s.semester, '')) = lower(h.semester)
        AND lower(h.section) IN ('all', lower(coalesce(s.section, '')))
        AND coalesce(s.status_locked, 0) = 0 AND (s.academic_status IS NULL OR upper(s.academic_status) = 'ACTIVE')
    UNION ALL
    SELECT sheet_id, unnest(attendance).sbrn, 0, 1 FROM sheets
), numbers AS (
    SELECT sheet_id, sbrn, sum(enrolled) AS enrolled, sum(entries) AS entries
    FROM mentions
    WHERE sbrn IS NOT NULL
    GROUP BY ALL
)
SELECT sheet_id, count(*) FILTER (enrolled > 0) AS roster_size, count(*) FILTER (entries > 0) AS listed,
    coalesce(list(sbrn ORDER BY sbrn) FILTER (entries = 0), []) AS left_out,
    coalesce(list(sbrn ORDER BY sbrn) FILTER (enrolled = 0), []) AS strangers,
    coalesce(list(sbrn ORDER BY sbrn) FILTER (entries > 1), []) AS repeated
FROM sheets
LEFT JOIN numbers USING (sheet_id)
GROUP BY sheet_id
