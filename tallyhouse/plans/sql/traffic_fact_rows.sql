-- All columns but row_sid, whose values are free.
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
SELECT dataset_serial, start_timestamp AS utc_timestamp,
       strftime(start_timestamp, '%Y%m%d')::INT AS utc_date_sid, hour(start_timestamp) AS utc_hour_sid,
       CASE WHEN p.timezone IN (SELECT name FROM pg_timezone_names())
            THEN p.timezone ELSE 'UTC' END AS platform_timezone,
       platform_id, publisher_account_nk, ad_unit_nk, advertiser_account_nk, line_item_nk,
       country_code, r.currency, requests AS tot_requests, impressions AS tot_impressions,
       clicks AS tot_clicks, view_conversions AS tot_view_conversions,
       click_conversions AS tot_click_conversions,
       CASE WHEN regexp_full_match(publisher_revenue, '-?\d{1,12}(\.\d{1,6})?')
            THEN publisher_revenue::DECIMAL(18,6) END AS tot_publisher_revenue,
       CASE WHEN regexp_full_match(spend, '-?\d{1,12}(\.\d{1,6})?')
            THEN spend::DECIMAL(18,6) END AS tot_spend
FROM feed_rows r JOIN winners USING (dataset_serial) LEFT JOIN platform_dim p USING (platform_id)
