SELECT 1 AS check_id, 'high' AS priority, count(*) AS bad_count,
       to_json(struct_pack(platform_id))::VARCHAR AS detail
FROM hourly_fact ANTI JOIN platform_dim USING (platform_id)
WHERE platform_id IS NOT NULL GROUP BY platform_id
UNION ALL
SELECT 2, 'medium', 1, to_json(struct_pack(row_sid, tot_clicks, tot_impressions))::VARCHAR
FROM hourly_fact WHERE tot_clicks > tot_impressions
UNION ALL
SELECT 3, 'high', 1, to_json(struct_pack(row_sid, utc_date_sid, utc_hour_sid))::VARCHAR
FROM hourly_fact
WHERE utc_date_sid != strftime(utc_timestamp, '%Y%m%d')::INT OR utc_hour_sid != hour(utc_timestamp)
UNION ALL
SELECT 4, 'low', copies - 1, to_json(struct_pack(dataset_serial, platform_id, ad_unit_nk))::VARCHAR
FROM (SELECT *, count(*) AS copies FROM feed_rows GROUP BY ALL) WHERE copies > 1
UNION ALL
SELECT 5, 'high', count(*), to_json(struct_pack(dataset_serial))::VARCHAR
FROM feed_rows ANTI JOIN feed_datasets USING (dataset_serial) GROUP BY dataset_serial
UNION ALL
SELECT DISTINCT 6, 'medium', 1, to_json(struct_pack(patch_id, row_sid))::VARCHAR
FROM revenue_patches ANTI JOIN hourly_fact USING (row_sid)
UNION ALL
SELECT 7, 'medium', 1, to_json(struct_pack(history_id, copies := count(*)))::VARCHAR
FROM line_item_history GROUP BY history_id HAVING count(*) > 1
UNION ALL
SELECT 8, 'low', 1, to_json(struct_pack(row_sid))::VARCHAR
FROM hourly_fact WHERE platform_id IS NULL
