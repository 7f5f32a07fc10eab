WITH zones AS (
    SELECT platform_id,
           CASE WHEN timezone IN (SELECT name FROM pg_timezone_names())
                THEN timezone ELSE 'UTC' END AS zone
    FROM platform_dim
), ended AS (
    SELECT DISTINCT platform_id, zone, timezone(zone, timezone('UTC', rs_utc_hour))::DATE AS day
    FROM rollup_state, zones
    WHERE store_name = 'master'
      AND timezone(zone, timezone('UTC', rs_utc_hour + INTERVAL 1 HOUR))::DATE > day
), due AS (
    SELECT f.*, day FROM hourly_fact f
    JOIN ended e ON e.platform_id = f.platform_id
                AND day = timezone(zone, timezone('UTC', utc_timestamp))::DATE
), in_force AS (
    SELECT * FROM (SELECT platform_id, ad_unit_nk, day, coalesce(sum(tot_impressions), 0) AS volume
                   FROM due GROUP BY ALL)
    JOIN ad_unit_deals USING (platform_id, ad_unit_nk)
    WHERE (valid_from IS NULL OR valid_from <= day) AND (valid_to IS NULL OR day <= valid_to)
    QUALIFY row_number() OVER (
        PARTITION BY platform_id, ad_unit_nk, day ORDER BY version_no DESC, deal_id DESC) = 1
), shares AS (
    SELECT platform_id, ad_unit_nk, day, (tier.share_bps * 0.0001)::DECIMAL(5,4) AS publisher_share
    FROM (SELECT *, unnest(tiers) AS tier FROM in_force WHERE upper(trim(deal_type)) = 'VARIABLE')
    WHERE tier.min_impressions <= volume AND tier.share_bps BETWEEN 0 AND 10000
    QUALIFY row_number() OVER (PARTITION BY platform_id, ad_unit_nk, day
                               ORDER BY tier.min_impressions DESC, tier.share_bps DESC) = 1
), settled AS (
    SELECT *, tot_publisher_revenue + tot_network_revenue AS gross,
           round(gross::DECIMAL(30,6) * publisher_share, 6) AS publisher_part
    FROM due JOIN shares USING (platform_id, ad_unit_nk, day)
)
SELECT platform_id, ad_unit_nk, strftime(day, '%Y%m%d')::INT AS instance_date_sid, publisher_share,
       count(*) AS row_count, sum(tot_impressions)::BIGINT AS tot_impressions,
       sum(tot_publisher_revenue)::DECIMAL(28,6) AS old_publisher_revenue,
       sum(coalesce(publisher_part, tot_publisher_revenue))::DECIMAL(28,6) AS tot_publisher_revenue,
       sum(coalesce(gross - publisher_part, tot_network_revenue))::DECIMAL(28,6)
           AS tot_network_revenue
FROM settled GROUP BY ALL
