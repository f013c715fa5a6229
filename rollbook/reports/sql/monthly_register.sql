-- One character per day for every student, subject and month.
WITH months AS (
    SELECT sbrn, lower(trim(a.semester)) AS semester, lower(trim(subject_id)) AS subject_id,
        date_trunc('month', class_date)::DATE AS month_start, s.department,
        list(DISTINCT day(class_date)) AS marked,
        coalesce(list(DISTINCT day(class_date)) FILTER (attended = 1), []) AS present
    FROM attendance_daily a
    JOIN students s USING (sbrn)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT * EXCLUDE (marked, present),
    array_to_string([
        CASE WHEN list_contains(present, d) THEN 'P' WHEN list_contains(marked, d) THEN 'A' ELSE '.' END
        FOR d IN generate_series(1, day(last_day(month_start)))
    ], '') AS register,
    len(present)::INTEGER AS present_days, len(marked)::INTEGER AS marked_days
FROM months
