-- The outer join leaves one row of nulls for an empty table, so that every column still appears.
WITH texts AS (SELECT COLUMNS(*)::VARCHAR FROM feed_rows)
SELECT column_name, count(DISTINCT value) AS distinct_count,
       (SELECT count(*) FROM feed_rows) - count(value) AS null_count,
       max(length(value))::INT AS max_length, avg(length(value)) AS avg_length
FROM (SELECT texts.* FROM (SELECT 1) LEFT JOIN texts ON true)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
