SELECT table_name, partition_key, partition_value, status_id, file_path,
       count(*) OVER entries AS versions,
       count(*) FILTER (is_active = 1) OVER entries AS active_entries,
       CASE WHEN active_entries = 0 THEN 'dropped'
            WHEN active_entries = 1 AND is_active = 1 THEN 'ok' ELSE 'conflict' END AS state
FROM partition_status
WINDOW entries AS (PARTITION BY table_name, partition_key, partition_value)
QUALIFY row_number() OVER (entries ORDER BY created_datetime DESC, status_id DESC) = 1
