WITH zoned AS (
    SELECT *, CASE WHEN platform_timezone IN (SELECT name FROM pg_timezone_names())
                   THEN platform_timezone ELSE 'UTC' END AS zone
    FROM hourly_fact WHERE line_item_nk IS NOT NULL
), localised AS (
    SELECT *, timezone(zone, timezone('UTC', utc_timestamp)) AS local_time FROM zoned
)
SELECT strftime(local_time, '%Y%m01')::INT AS instance_month_sid, platform_timezone, platform_id,
       line_item_nk, currency, count(*) AS tot_rows,
       sum(tot_impressions)::BIGINT AS tot_impressions, sum(tot_spend)::DECIMAL(28,6) AS tot_spend
FROM localised
WHERE date_trunc('month', local_time) < date_trunc('month', timezone(zone, timezone('UTC',
    (SELECT max(utc_timestamp) FROM hourly_fact) + INTERVAL 1 HOUR)))
GROUP BY ALL
