WITH zones AS (
    SELECT platform_id,
           CASE WHEN timezone IN (SELECT name FROM pg_timezone_names())
                THEN timezone ELSE 'UTC' END AS zone
    FROM platform_dim
), localised AS (
    SELECT utc_timestamp, zone, timezone(zone, timezone('UTC', utc_timestamp)) AS local_time
    FROM (SELECT DISTINCT utc_timestamp FROM hourly_fact), (SELECT DISTINCT zone FROM zones)
)
SELECT utc_timestamp, zone AS timezone, strftime(local_time, '%Y%m01')::INT AS instance_month_sid,
       timezone('UTC', timezone(zone, last_day(local_time) + INTERVAL 23 HOUR)) AS month_end_utc
FROM localised
