-- Texts without the runs of three lines, or of 50 words, that occurred before. Every run is compared.
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM lines
    WHERE content != ''
), ahead AS (
    SELECT doc_id, number, list(content) OVER three AS contents, list(number) OVER three AS numbers
    FROM filled
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), runs AS (
    SELECT doc_id, number, numbers[size] AS last_number, array_to_string(contents[:size], chr(10)) AS run
    FROM (SELECT *, unnest(generate_series(1, len(numbers))) AS size FROM ahead)
    WHERE size = 3 OR len(regexp_extract_all(run, '[^\x20\x09-\x0D]+')) >= 50
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(number, last_number)) AS number, true AS goes
    FROM (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, number) > 1)
), shortened AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), '') AS text,
        count(goes) AS removed_lines
    FROM lines
    LEFT JOIN removed USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, shortened.text, coalesce(removed_lines, 0)::INTEGER AS removed_lines
FROM documents
LEFT JOIN shortened USING (doc_id)
