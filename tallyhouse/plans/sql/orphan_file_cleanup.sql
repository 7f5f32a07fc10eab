SELECT file_path, min(table_name) AS table_name, count(*) AS entries,
       sum(file_size)::BIGINT AS file_size, max(modified_datetime) AS retired_at
FROM partition_status GROUP BY file_path
HAVING count(*) = count(*) FILTER (is_active = 0 AND modified_datetime < '2024-11-02')
