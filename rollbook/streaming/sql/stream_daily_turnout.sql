-- Turnout per department and date from the latest sheet of each lesson.
WITH sheets AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(date, '\d{4}-\d\d?-\d\d?') THEN try_cast(date AS DATE) END AS class_date
    FROM attendance_sheets
), counting AS (
    SELECT * FROM sheets
    WHERE class_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lower(trim(department)), lower(trim(semester)), lower(trim(section)), lower(trim(subject)),
            class_date
        ORDER BY submitted_at DESC, sheet_id) = 1
), entries AS (
    SELECT sheet_id, unnest(attendance) AS entry, generate_subscripts(attendance, 1) AS place FROM counting
), firsts AS (
    SELECT sheet_id, arg_min(entry.present, place) AS came
    FROM entries
    WHERE entry.sbrn IS NOT NULL AND entry.present IS NOT NULL
    GROUP BY sheet_id, entry.sbrn
)
SELECT lower(trim(department)) AS department, class_date, count(DISTINCT sheet_id) AS roll_calls,
    count(came) AS marks, count(*) FILTER (came) AS present
FROM counting
LEFT JOIN firsts USING (sheet_id)
GROUP BY 1, 2
