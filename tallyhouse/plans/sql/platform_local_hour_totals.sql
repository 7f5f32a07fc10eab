WITH zones AS (
    SELECT platform_id,
           CASE WHEN timezone IN (SELECT name FROM pg_timezone_names())
                THEN timezone ELSE 'UTC' END AS zone
    FROM platform_dim
)
SELECT platform_id,
       strftime(timezone(zone, timezone('UTC', utc_timestamp)), '%Y%m%d%H')::INT
           AS instance_datehour_sid,
       count(*) AS row_count,
       sum(tot_impressions)::BIGINT AS tot_impressions,
       sum(tot_clicks)::BIGINT AS tot_clicks,
       sum(tot_spend)::DECIMAL(28,6) AS tot_spend
FROM hourly_fact JOIN zones USING (platform_id) GROUP BY ALL
