WITH arrived AS (
    SELECT dataset_serial, count(*) AS all_rows,
           count(*) FILTER (platform_id NOT IN (SELECT platform_id FROM platform_dim)
                            AND platform_id IS NOT NULL) AS stray_rows
    FROM feed_rows GROUP BY dataset_serial
), judged AS (
    SELECT dataset_serial,
           CASE WHEN len(data_files) = 0 THEN 1
                WHEN strftime(start_timestamp, 'currency_rate-%Y%m%d-')
                     NOT IN (SELECT file_name[:23] FROM rate_lines) THEN 2
                WHEN all_rows IS NULL THEN 3
                WHEN stray_rows * 20 > all_rows THEN 4 END AS failed_step
    FROM feed_datasets LEFT JOIN arrived USING (dataset_serial) WHERE dataset_status = 'READY'
)
SELECT dataset_serial, failed_step IS NULL AS may_run, failed_step,
       ['has_files', 'rates_present', 'rows_arrived', 'platforms_known'][failed_step] AS failed_check
FROM judged
