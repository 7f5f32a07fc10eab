WITH zoned AS (
    SELECT *, CASE WHEN platform_timezone IN (SELECT name FROM pg_timezone_names())
                   THEN platform_timezone ELSE 'UTC' END AS zone
    FROM hourly_fact
), localised AS (
    SELECT *, timezone(zone, timezone('UTC', utc_timestamp)) AS local_time FROM zoned
), closings AS (
    SELECT rs_utc_hour, platform_timezone, zone,
           timezone(zone, timezone('UTC', rs_utc_hour))::DATE AS day
    FROM rollup_state, (SELECT DISTINCT platform_timezone, zone FROM zoned)
    WHERE store_name = 'master'
      AND timezone(zone, timezone('UTC', rs_utc_hour + INTERVAL 1 HOUR))::DATE > day
), day_hours AS (
    SELECT rs_utc_hour, platform_timezone, day,
           date_trunc('hour', rs_utc_hour) + to_hours(shift) AS utc_hour
    FROM closings, range(-48, 48) AS shifts(shift)
    WHERE timezone(zone, timezone('UTC', utc_hour))::DATE = day
)
SELECT rs_utc_hour, platform_timezone, strftime(day, '%Y%m%d')::INT AS instance_date_sid,
       min(utc_hour) AS first_utc_hour, count(*)::INT AS hours_in_day,
       (SELECT count(*) FROM localised f
        WHERE f.platform_timezone = h.platform_timezone AND f.local_time::DATE = h.day) AS fact_rows
FROM day_hours h GROUP BY rs_utc_hour, platform_timezone, day
