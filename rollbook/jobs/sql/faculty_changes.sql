-- The teachers changed since the previous export.
SELECT * FROM faculty WHERE last_updated > TIMESTAMP '2024-02-15 12:00:00'
