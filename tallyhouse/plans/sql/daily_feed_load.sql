WITH usable AS (
    SELECT * FROM feed_datasets d
    WHERE NOT EXISTS (
        SELECT 1 FROM feed_datasets o
        WHERE o.feed_name = d.feed_name AND o.dataset_serial <= d.dataset_serial
          AND o.dataset_status IS DISTINCT FROM 'READY')
), winners AS (
    SELECT start_timestamp, max(dataset_serial) AS dataset_serial FROM usable
    WHERE feed_name = 'billing_daily' AND len(data_files) > 0 GROUP BY ALL
)
SELECT strftime(start_timestamp, '%Y%m01')::INT AS utc_month_sid,
       date_trunc('month', start_timestamp)::TIMESTAMP AS utc_rollup_date,
       platform_id, publisher_account_nk, currency,
       sum(requests)::BIGINT AS tot_requests,
       sum(impressions)::BIGINT AS tot_impressions,
       sum(clicks)::BIGINT AS tot_clicks,
       sum(CASE WHEN regexp_full_match(spend, '-?\d{1,12}(\.\d{1,6})?')
                THEN spend::DECIMAL(18,6) END)::DECIMAL(28,6) AS tot_spend
FROM feed_rows JOIN winners USING (dataset_serial)
WHERE last_day(start_timestamp) <= (SELECT max(start_timestamp) FROM winners)
GROUP BY ALL
