WITH usable AS (
    SELECT * FROM feed_datasets d
    WHERE NOT EXISTS (
        SELECT 1 FROM feed_datasets o
        WHERE o.feed_name = d.feed_name AND o.dataset_serial <= d.dataset_serial
          AND o.dataset_status IS DISTINCT FROM 'READY')
), handled AS (
    SELECT * FROM usable WHERE date_created < '2024-11-01'
), newest AS (
    SELECT * FROM usable
    QUALIFY dataset_serial = max(dataset_serial) OVER (PARTITION BY feed_name, start_timestamp)
)
SELECT dataset_serial, feed_name, start_timestamp,
       if(len(data_files) = 0, 'record_only', 'load') AS action,
       row_number() OVER (PARTITION BY feed_name ORDER BY start_timestamp) AS load_order,
       EXISTS (SELECT 1 FROM handled h
               WHERE h.feed_name = n.feed_name AND h.start_timestamp >= n.start_timestamp)
           AS is_republish
FROM newest n WHERE dataset_serial NOT IN (SELECT dataset_serial FROM handled)
