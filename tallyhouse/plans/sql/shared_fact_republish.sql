WITH usable AS (
    SELECT * FROM feed_datasets d
    WHERE NOT EXISTS (
        SELECT 1 FROM feed_datasets o
        WHERE o.feed_name = d.feed_name AND o.dataset_serial <= d.dataset_serial
          AND o.dataset_status IS DISTINCT FROM 'READY')
), applied AS (
    SELECT * FROM usable
    WHERE feed_name IN ('traffic_hourly', 'conversion_hourly') AND len(data_files) > 0
)
SELECT strftime(start_timestamp, '%Y%m%d%H')::INT AS utc_datehour_sid, dataset_serial,
       platform_id, ad_unit_nk, line_item_nk, requests AS tot_requests,
       impressions AS tot_impressions, clicks AS tot_clicks,
       view_conversions AS tot_view_conversions, click_conversions AS tot_click_conversions
FROM feed_rows r JOIN applied own USING (dataset_serial)
WHERE NOT EXISTS (
    SELECT 1 FROM applied later
    WHERE later.start_timestamp = own.start_timestamp AND later.dataset_serial > own.dataset_serial
      AND NOT coalesce(if(later.feed_name = 'traffic_hourly',
                          r.view_conversions + r.click_conversions > 0,
                          r.view_conversions + r.click_conversions = 0), false))
