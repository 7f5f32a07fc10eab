WITH intervals AS (
    SELECT ds_interval, count(*) AS row_count,
           CASE WHEN regexp_full_match(ds_interval, '\d{4}-\d\d-\d\d_([01]\d|2[0-3])')
                THEN try_strptime(ds_interval, '%Y-%m-%d_%H')
                WHEN regexp_full_match(ds_interval, '\d{4}-\d\d-\d\d')
                THEN try_strptime(ds_interval, '%Y-%m-%d') END AS utc_timestamp
    FROM feed_rows GROUP BY ds_interval
)
SELECT ds_interval,
       CASE WHEN utc_timestamp IS NULL THEN 'invalid' WHEN length(ds_interval) = 13 THEN 'hourly'
            ELSE 'daily' END AS grain,
       utc_timestamp, strftime(utc_timestamp, '%Y%m%d')::INT AS utc_date_sid,
       hour(utc_timestamp)::INT AS utc_hour_sid,
       strftime(utc_timestamp, '%Y%m%d%H')::BIGINT AS utc_datehour_sid,
       strftime(utc_timestamp, '%Y%m01')::INT AS utc_month_sid, row_count
FROM intervals
