WITH RECURSIVE positions AS (
    SELECT feed_name, dataset_serial AS checkpoint_serial, start_timestamp AS checkpoint_start
    FROM feed_datasets WHERE dataset_status = 'READY' AND date_created < '2024-10-28'
    QUALIFY row_number() OVER (
        PARTITION BY feed_name ORDER BY start_timestamp DESC, dataset_serial DESC) = 1
), unblocked AS (
    SELECT * FROM feed_datasets JOIN positions USING (feed_name)
    WHERE dataset_serial > checkpoint_serial
    QUALIFY bool_and(dataset_status IS NOT DISTINCT FROM 'READY')
        OVER (PARTITION BY feed_name ORDER BY dataset_serial)
), candidates AS (
    SELECT *, row_number() OVER (PARTITION BY feed_name ORDER BY start_timestamp) AS position
    FROM (SELECT * FROM unblocked
          QUALIFY dataset_serial
              = max(dataset_serial) OVER (PARTITION BY feed_name, start_timestamp))
), walk AS (
    SELECT feed_name, 0::BIGINT AS position, 0::BIGINT AS backlog, checkpoint_start AS chain_end,
           'N/A' AS latest_interval
    FROM positions
    UNION ALL
    SELECT feed_name, position, backlog + extends::INT, if(extends, start_timestamp, chain_end),
           readable_interval
    FROM (SELECT c.*, w.backlog, w.chain_end,
                 c.record_count > 0 AND c.date_created <= '2024-11-04 22:59:00'
                     AND c.start_timestamp = w.chain_end + (c.end_timestamp - c.start_timestamp)
                     AS extends
          FROM walk w JOIN candidates c ON c.feed_name = w.feed_name AND c.position = w.position + 1)
)
SELECT feed_name, checkpoint_serial, checkpoint_start, backlog, chain_end, latest_interval
FROM walk JOIN positions USING (feed_name)
QUALIFY position = max(position) OVER (PARTITION BY feed_name)
