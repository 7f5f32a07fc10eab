SELECT dimension, platform_id, natural_key, count(*) AS row_count,
       sum(tot_impressions)::BIGINT AS tot_impressions, min(utc_timestamp) AS first_hour,
       max(utc_timestamp) AS last_hour
FROM (
    SELECT 'platform' AS dimension, NULL::BIGINT AS natural_key, *
    FROM hourly_fact ANTI JOIN platform_dim USING (platform_id)
    UNION ALL
    SELECT 'line_item', line_item_nk, *
    FROM hourly_fact ANTI JOIN line_item_history USING (platform_id, line_item_nk)
    WHERE line_item_nk IS NOT NULL
    UNION ALL
    SELECT 'advertiser', advertiser_account_nk, *
    FROM hourly_fact ANTI JOIN line_item_history USING (platform_id, advertiser_account_nk)
    WHERE advertiser_account_nk IS NOT NULL
)
WHERE platform_id IS NOT NULL GROUP BY ALL
