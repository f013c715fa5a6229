-- The exam office's three downloads, with each row's rank in its feed.
SELECT 'result_subjects' AS table_name, [sbrn, semester, subject_id, attempt::VARCHAR] AS row_key, last_updated,
    rank() OVER (ORDER BY last_updated) AS feed_rank
FROM result_subjects
WHERE last_updated > TIMESTAMP '2024-02-15 12:00:00'
UNION ALL
SELECT 'results_semester', [sbrn, semester, attempt::VARCHAR], last_updated,
    rank() OVER (ORDER BY last_updated NULLS LAST)
FROM results_semester
UNION ALL
SELECT 'subjects', [subject_id, semester, department], NULL, rank() OVER (ORDER BY subject_id)
FROM subjects
