-- Semester totals against the sums of their subject marks.
WITH summed AS (
    SELECT sbrn, semester, attempt, count(*) AS papers,
        sum(marks_obtained) FILTER (isfinite(marks_obtained)) AS summed_marks
    FROM result_subjects
    GROUP BY ALL
), totals AS (
    SELECT sbrn, semester, attempt, CASE WHEN isfinite(total_marks) THEN total_marks END AS total_marks, 1 AS found
    FROM results_semester
)
SELECT sbrn, semester, attempt, coalesce(papers, 0) AS subject_rows, summed_marks, total_marks,
    CASE
        WHEN found IS NULL THEN 'no_total_row'
        WHEN papers IS NULL THEN 'no_subject_rows'
        WHEN summed_marks IS NULL OR total_marks IS NULL THEN 'unknown'
        WHEN abs(summed_marks - total_marks) < 0.005 THEN 'match'
        ELSE 'mismatch'
    END AS verdict
FROM summed
FULL JOIN totals USING (sbrn, semester, attempt)
