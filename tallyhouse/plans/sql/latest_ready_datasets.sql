WITH usable AS (
    SELECT * FROM feed_datasets d
    WHERE NOT EXISTS (
        SELECT 1 FROM feed_datasets o
        WHERE o.feed_name = d.feed_name AND o.dataset_serial <= d.dataset_serial
          AND o.dataset_status IS DISTINCT FROM 'READY')
)
SELECT feed_name, start_timestamp, dataset_serial, revision,
       feed_schema.version_no AS schema_version,
       count(*) OVER (PARTITION BY feed_name, start_timestamp) AS versions_seen,
       len(data_files)::INT AS file_count,
       coalesce((SELECT string_agg(f.locator, ',' ORDER BY f.file_index NULLS FIRST, f.locator)
                 FROM (SELECT unnest(data_files) AS f)), '') AS locators
FROM usable
QUALIFY dataset_serial = max(dataset_serial) OVER (PARTITION BY feed_name, start_timestamp)
