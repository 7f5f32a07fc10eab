WITH arrived AS (SELECT dataset_serial, count(*) AS n FROM feed_rows GROUP BY ALL)
SELECT dataset_serial, feed_name, start_timestamp, record_count AS claimed_rows,
       coalesce(list_sum([f.record_count FOR f IN data_files]), 0)::BIGINT AS file_rows,
       coalesce(n, 0) AS arrived_rows,
       CASE WHEN claimed_rows != file_rows THEN 'inconsistent'
            WHEN arrived_rows < claimed_rows THEN 'short'
            WHEN arrived_rows > claimed_rows THEN 'surplus' ELSE 'complete' END AS outcome
FROM feed_datasets LEFT JOIN arrived USING (dataset_serial) WHERE dataset_status = 'READY'
