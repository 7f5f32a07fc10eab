WITH usable AS (
    SELECT * FROM feed_datasets WHERE feed_name = 'audience_daily'
    QUALIFY bool_and(dataset_status IS NOT DISTINCT FROM 'READY'
                     AND (hour(start_timestamp) = 0 OR len(data_files) = 0))
        OVER (ORDER BY dataset_serial)
), winners AS (
    SELECT start_timestamp, max(dataset_serial) AS dataset_serial FROM usable
    WHERE len(data_files) > 0 GROUP BY ALL
), loaded AS (
    SELECT *, lower(trim(device_type, ' ')) AS device
    FROM feed_rows JOIN winners USING (dataset_serial)
), devices AS (
    SELECT device, row_number() OVER (ORDER BY device) AS device_sid
    FROM (SELECT DISTINCT device FROM loaded WHERE device IS NOT NULL)
)
SELECT strftime(start_timestamp, '%Y%m01')::INT AS utc_month_sid, platform_id, device_sid,
       count(*) AS tot_rows, sum(impressions)::BIGINT AS tot_impressions,
       sum(CASE WHEN regexp_full_match(spend, '-?\d{1,12}(\.\d{1,6})?')
                THEN spend::DECIMAL(18,6) END)::DECIMAL(28,6) AS tot_spend
FROM loaded LEFT JOIN devices USING (device)
WHERE last_day(start_timestamp) <= (SELECT max(start_timestamp) FROM winners)
GROUP BY ALL
