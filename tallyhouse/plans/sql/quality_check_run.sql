WITH counts(check_id, priority, bad_count) AS (
    SELECT 1, 'high', count(platform_id) FROM hourly_fact ANTI JOIN platform_dim USING (platform_id)
    UNION ALL
    SELECT 2, 'medium', count(*) FROM hourly_fact WHERE tot_clicks > tot_impressions
    UNION ALL
    SELECT 3, 'high', count(*) FROM hourly_fact
    WHERE utc_date_sid != strftime(utc_timestamp, '%Y%m%d')::INT
       OR utc_hour_sid != hour(utc_timestamp)
    UNION ALL
    SELECT 4, 'low', count(*) FROM (FROM feed_rows EXCEPT ALL SELECT DISTINCT * FROM feed_rows)
    UNION ALL
    SELECT 5, 'high', count(*) FROM feed_rows ANTI JOIN feed_datasets USING (dataset_serial)
    UNION ALL
    SELECT 6, 'medium', count(DISTINCT patch_id)
    FROM revenue_patches ANTI JOIN hourly_fact USING (row_sid)
    UNION ALL
    SELECT 7, 'medium', count(*)
    FROM (SELECT 1 FROM line_item_history GROUP BY history_id HAVING count(*) > 1)
    UNION ALL
    SELECT 8, 'low', count(*) FROM hourly_fact WHERE platform_id IS NULL
)
SELECT *, bad_count > 0 AS failed FROM counts
