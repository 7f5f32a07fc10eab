WITH usable AS (
    SELECT * FROM feed_datasets d
    WHERE NOT EXISTS (
        SELECT 1 FROM feed_datasets o
        WHERE o.feed_name = d.feed_name AND o.dataset_serial <= d.dataset_serial
          AND o.dataset_status IS DISTINCT FROM 'READY')
), winners AS (
    SELECT start_timestamp, max(dataset_serial) AS dataset_serial FROM usable
    WHERE feed_name = 'traffic_hourly' AND len(data_files) > 0 GROUP BY ALL
)
SELECT strftime(start_timestamp, '%Y%m%d')::INT AS utc_date_sid,
       platform_id, publisher_account_nk, country_code,
       sum(requests)::BIGINT AS tot_requests,
       sum(impressions)::BIGINT AS tot_impressions,
       sum(clicks)::BIGINT AS tot_clicks,
       sum(view_conversions)::BIGINT AS tot_view_conversions,
       sum(click_conversions)::BIGINT AS tot_click_conversions
FROM feed_rows JOIN winners USING (dataset_serial)
WHERE start_timestamp::DATE + INTERVAL 23 HOUR <= (SELECT max(start_timestamp) FROM winners)
GROUP BY ALL
