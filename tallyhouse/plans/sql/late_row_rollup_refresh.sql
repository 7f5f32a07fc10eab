WITH zoned AS (
    SELECT *, CASE WHEN platform_timezone IN (SELECT name FROM pg_timezone_names())
                   THEN platform_timezone ELSE 'UTC' END AS zone
    FROM hourly_fact
), localised AS (
    SELECT *, timezone(zone, timezone('UTC', utc_timestamp)) AS local_time FROM zoned
)
SELECT strftime(local_time, '%Y%m%d')::INT AS instance_date_sid, platform_timezone, platform_id,
       count(*) FILTER (NOT early) AS new_rows,
       (sum(tot_impressions) FILTER (early))::BIGINT AS old_impressions,
       sum(tot_impressions)::BIGINT AS tot_impressions,
       (sum(tot_spend) FILTER (early))::DECIMAL(28,6) AS old_spend,
       sum(tot_spend)::DECIMAL(28,6) AS tot_spend
FROM (SELECT *, loaded_at < '2024-10-25' AS early FROM localised
      QUALIFY count(DISTINCT early) OVER (PARTITION BY local_time::DATE, platform_timezone) = 2)
GROUP BY ALL
