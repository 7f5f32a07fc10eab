-- The keys are unique up to copies, so a merge ends with as many rows as the source has.
WITH sources AS (
    SELECT 'history' AS dimension, count(*) AS new_rows, coalesce(max(epoch), 0) AS new_mark,
           count(*) FILTER (epoch <= 7000) AS old_rows,
           coalesce(max(epoch) FILTER (epoch <= 7000), 0) AS old_mark
    FROM line_item_history
    UNION ALL
    SELECT unnest(['platform', 'keyless']), count(*), coalesce(max(epoch), 0),
           count(*) FILTER (epoch <= 7000), coalesce(max(epoch) FILTER (epoch <= 7000), 0)
    FROM platform_dim
), runs AS (
    SELECT unnest([1, 2, 3]) AS run_no
)
SELECT run_no, dimension,
       CASE WHEN run_no = 1 THEN 'copied' WHEN new_mark = old_mark THEN 'unchanged'
            WHEN dimension = 'keyless' THEN 'failed' WHEN run_no = 2 THEN 'merged'
            ELSE 'unchanged' END AS outcome,
       if(run_no = 1 OR dimension = 'keyless', old_rows, new_rows) AS target_rows,
       if(run_no = 1 OR dimension = 'keyless', old_mark, new_mark) AS mark
FROM runs, sources
UNION ALL
SELECT run_no, 'carrier', 'copied', (SELECT count(*) FROM carrier_dim), NULL FROM runs
