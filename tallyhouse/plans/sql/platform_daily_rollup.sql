WITH zoned AS (
    SELECT *, CASE WHEN platform_timezone IN (SELECT name FROM pg_timezone_names())
                   THEN platform_timezone ELSE 'UTC' END AS zone
    FROM hourly_fact
), localised AS (
    SELECT *, timezone(zone, timezone('UTC', utc_timestamp)) AS local_time FROM zoned
)
SELECT strftime(local_time, '%Y%m%d')::INT AS instance_date_sid, platform_timezone,
       platform_id, publisher_account_nk, advertiser_account_nk, country_code, currency,
       sum(tot_requests)::BIGINT AS tot_requests,
       sum(tot_impressions)::BIGINT AS tot_impressions,
       sum(tot_clicks)::BIGINT AS tot_clicks,
       sum(tot_view_conversions)::BIGINT AS tot_view_conversions,
       sum(tot_click_conversions)::BIGINT AS tot_click_conversions,
       sum(tot_publisher_revenue)::DECIMAL(28,6) AS tot_publisher_revenue,
       sum(tot_network_revenue)::DECIMAL(28,6) AS tot_network_revenue,
       sum(tot_publisher_cpd_revenue)::DECIMAL(28,6) AS tot_publisher_cpd_revenue,
       sum(tot_network_cpd_revenue)::DECIMAL(28,6) AS tot_network_cpd_revenue,
       sum(tot_spend)::DECIMAL(28,6) AS tot_spend
FROM localised
WHERE date_trunc('day', local_time) < date_trunc('day', timezone(zone, timezone('UTC',
    (SELECT max(utc_timestamp) FROM hourly_fact) + INTERVAL 1 HOUR)))
GROUP BY ALL
