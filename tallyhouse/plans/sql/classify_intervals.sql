WITH marked AS (
    SELECT *, if(contains(readable_interval, '_'), INTERVAL 1 HOUR, INTERVAL 24 HOUR) AS step,
           max(start_timestamp) OVER (
               PARTITION BY feed_name ORDER BY dataset_serial
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before
    FROM feed_datasets WHERE dataset_status = 'READY'
)
SELECT dataset_serial, feed_name, start_timestamp, mark_before,
       CASE WHEN start_timestamp > mark_before + step THEN 'gap'
            WHEN start_timestamp < mark_before + step THEN 'republish'
            ELSE 'sequential' END AS arrival
FROM marked
