WITH zones AS (
    SELECT advertiser_account_nk, platform_id,
           CASE WHEN advertiser_timezone IN (SELECT name FROM pg_timezone_names())
                THEN advertiser_timezone ELSE 'UTC' END AS zone
    FROM line_item_history
    QUALIFY row_number() OVER (
        PARTITION BY advertiser_account_nk, platform_id ORDER BY epoch DESC, history_id DESC) = 1
)
SELECT advertiser_account_nk, platform_id,
       strftime(timezone(zone, timezone('UTC', utc_timestamp)), '%Y%m%d')::INT AS advt_date_sid,
       currency, count(*) AS row_count,
       sum(tot_requests)::BIGINT AS tot_requests,
       sum(tot_impressions)::BIGINT AS tot_impressions,
       sum(tot_clicks)::BIGINT AS tot_clicks,
       sum(tot_view_conversions)::BIGINT AS tot_view_conversions,
       sum(tot_click_conversions)::BIGINT AS tot_click_conversions,
       sum(tot_spend)::DECIMAL(28,6) AS tot_spend
FROM hourly_fact JOIN zones USING (advertiser_account_nk, platform_id) GROUP BY ALL
