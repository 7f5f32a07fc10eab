WITH parsed AS (
    SELECT log_name, line_no, unnest(regexp_extract(line_text,
        '(?s)^\[\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\] INFO: (Set|Forced) mark ([^ ]+) to (.*)$',
        ['verb', 'mark_name', 'text']))
    FROM job_logs
), updates AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d_([01]\d|2[0-3])( UTC)?')
                THEN try_strptime(text[:13], '%Y-%m-%d_%H')
                WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN try_strptime(text, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d')
                THEN try_strptime(text, '%Y-%m-%d') END AS value,
           count(value) FILTER (verb = 'Forced')
               OVER (PARTITION BY log_name, mark_name ORDER BY line_no) AS era
    FROM parsed WHERE verb != ''
), judged AS (
    SELECT *, value < max(value) OVER (PARTITION BY log_name, mark_name, era ORDER BY line_no)
                  AS is_stale
    FROM updates
)
SELECT log_name, mark_name, arg_max(value, line_no) FILTER (NOT is_stale) AS mark_value,
       count(*) FILTER (NOT is_stale) AS applied, count(*) FILTER (is_stale) AS stale,
       count(*) FILTER (value IS NULL) AS unreadable
FROM judged GROUP BY ALL
