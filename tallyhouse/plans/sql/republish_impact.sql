WITH pairs AS (
    SELECT dataset_serial, feed_name, start_timestamp,
           lag(dataset_serial) OVER (PARTITION BY feed_name, start_timestamp ORDER BY dataset_serial)
               AS previous_serial
    FROM feed_datasets WHERE dataset_status = 'READY' AND len(data_files) > 0
    QUALIFY previous_serial IS NOT NULL
), compared AS (
    SELECT dataset_serial AS serial, platform_id, ad_unit_nk, line_item_nk, country_code,
           impressions, clicks
    FROM feed_rows
), new_rows AS (
    SELECT dataset_serial, compared.* EXCLUDE (serial)
    FROM pairs JOIN compared ON serial = dataset_serial
), old_rows AS (
    SELECT dataset_serial, compared.* EXCLUDE (serial)
    FROM pairs JOIN compared ON serial = previous_serial
), changes AS (
    SELECT 'same' AS kind, * FROM (FROM new_rows INTERSECT ALL FROM old_rows)
    UNION ALL SELECT 'removed', * FROM (FROM old_rows EXCEPT ALL FROM new_rows)
    UNION ALL SELECT 'added', * FROM (FROM new_rows EXCEPT ALL FROM old_rows)
)
SELECT dataset_serial, previous_serial, feed_name, start_timestamp,
       count(*) FILTER (kind = 'same') AS rows_same,
       count(*) FILTER (kind = 'removed') AS rows_removed,
       count(*) FILTER (kind = 'added') AS rows_added,
       coalesce(sum(CASE kind WHEN 'added' THEN impressions WHEN 'removed' THEN -impressions END),
                0)::BIGINT AS impressions_change
FROM pairs LEFT JOIN changes USING (dataset_serial) GROUP BY ALL
