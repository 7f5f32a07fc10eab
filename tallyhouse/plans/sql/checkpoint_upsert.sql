SELECT dataset_serial, feed_name, start_timestamp, revision, record_count,
       (SELECT count(*) FROM feed_rows r WHERE r.dataset_serial = d.dataset_serial) AS loaded_rows,
       if(date_created < '2024-11-01', 1, 2) AS first_run,
       if(date_created >= '2024-10-30', 2, 1) AS last_run
FROM feed_datasets d WHERE dataset_status = 'READY'
