SELECT strftime(utc_timestamp, '%Y%m%d')::INT AS utc_date_sid,
       date_trunc('day', utc_timestamp)::TIMESTAMP AS utc_rollup_date,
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
FROM hourly_fact
WHERE utc_timestamp::DATE + INTERVAL 23 HOUR <= (SELECT max(utc_timestamp) FROM hourly_fact)
GROUP BY 1, 2, platform_id, publisher_account_nk, advertiser_account_nk, country_code, currency
