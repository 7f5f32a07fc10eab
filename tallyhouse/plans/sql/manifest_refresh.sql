WITH observed AS (
    SELECT utc_date_sid || ',' || utc_hour_sid || ',''' || platform_timezone || '''' AS partition_value,
           count(*) AS row_count
    FROM hourly_fact GROUP BY ALL
), entries AS (
    SELECT partition_value, status_id, row_count AS old_row_count FROM partition_status
    WHERE table_name = 'mart.hourly_fact' AND is_active = 1
      AND partition_key = 'utc_date_sid,utc_hour_sid,platform_timezone'
    QUALIFY status_id = max(status_id) OVER (PARTITION BY partition_value)
)
SELECT partition_value, if(status_id IS NULL, 'insert', 'update') AS action, status_id,
       old_row_count, row_count
FROM observed LEFT JOIN entries USING (partition_value)
