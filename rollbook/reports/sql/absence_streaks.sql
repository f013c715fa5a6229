-- Runs of three or more missed days.
WITH days AS (
    SELECT sbrn, class_date, count(*) AS marks, bool_or(attended = 1) AS came,
        row_number() OVER (PARTITION BY sbrn ORDER BY class_date) AS day_number,
        max(class_date) OVER (PARTITION BY sbrn) AS last_marked
    FROM attendance_daily
    GROUP BY sbrn, class_date
), runs AS (
    SELECT *, day_number - row_number() OVER (PARTITION BY sbrn ORDER BY class_date) AS run FROM days WHERE NOT came
)
SELECT sbrn, min(class_date) AS first_date, max(class_date) AS last_date, count(*) AS missed_days,
    sum(marks)::BIGINT AS missed_marks, max(class_date) = max(last_marked) AS ongoing
FROM runs
GROUP BY sbrn, run
HAVING count(*) >= 3
