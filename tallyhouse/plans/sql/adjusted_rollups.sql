WITH latest_patches AS (
    SELECT * FROM revenue_patches
    QUALIFY row_number() OVER (PARTITION BY row_sid ORDER BY adjusted_at DESC, patch_id DESC) = 1
), patched AS (
    SELECT f.* REPLACE (
        if(p.patch_id IS NULL, f.tot_publisher_revenue, p.tot_publisher_revenue) AS tot_publisher_revenue,
        if(p.patch_id IS NULL, f.tot_network_revenue, p.tot_network_revenue) AS tot_network_revenue,
        if(p.patch_id IS NULL, f.tot_publisher_cpd_revenue, p.tot_publisher_cpd_revenue) AS tot_publisher_cpd_revenue,
        if(p.patch_id IS NULL, f.tot_network_cpd_revenue, p.tot_network_cpd_revenue) AS tot_network_cpd_revenue,
        if(p.patch_id IS NULL, f.tot_spend, p.tot_spend) AS tot_spend),
           CASE WHEN platform_timezone IN (SELECT name FROM pg_timezone_names())
                THEN platform_timezone ELSE 'UTC' END AS zone
    FROM hourly_fact f LEFT JOIN latest_patches p USING (row_sid)
), localised AS (
    SELECT *, timezone(zone, timezone('UTC', utc_timestamp))::DATE AS local_date,
           timezone(zone, timezone('UTC', max(utc_timestamp) OVER () + INTERVAL 1 HOUR)) AS frontier
    FROM patched
), terms AS (
    SELECT * FROM line_item_history
    QUALIFY row_number() OVER (
        PARTITION BY line_item_nk, platform_id ORDER BY epoch DESC, history_id DESC) = 1
), cut AS (
    SELECT row_sid, platform_id, line_item_nk, local_date, tot_impressions,
           (price::DECIMAL(38,6) * 1000000)::HUGEINT AS price_micros,
           price_micros * tot_impressions // sum(tot_impressions) OVER (
               PARTITION BY platform_id, line_item_nk, local_date) AS micros
    FROM localised JOIN terms USING (line_item_nk, platform_id)
    WHERE pricing_model_code = 'CPD' AND price >= 0 AND tot_impressions > 0
), shares AS (
    SELECT row_sid,
           ((micros + if(row_number() OVER (day ORDER BY tot_impressions DESC, row_sid) = 1,
                         price_micros - sum(micros) OVER day, 0))::DECIMAL(30,0)
            * 0.000001)::DECIMAL(18,6) AS share
    FROM cut WINDOW day AS (PARTITION BY platform_id, line_item_nk, local_date)
)
SELECT grain, strftime(date_trunc(grain, local_date), '%Y%m%d')::INT AS period_sid,
       platform_timezone, platform_id, publisher_account_nk, currency,
       sum(tot_impressions)::BIGINT AS tot_impressions,
       sum(tot_publisher_revenue) AS tot_publisher_revenue,
       sum(tot_network_revenue) AS tot_network_revenue,
       sum(tot_publisher_cpd_revenue) AS tot_publisher_cpd_revenue,
       sum(coalesce(share, tot_network_cpd_revenue)) AS tot_network_cpd_revenue,
       sum(tot_spend) AS tot_spend
FROM localised LEFT JOIN shares USING (row_sid), (VALUES ('day'), ('month')) AS grains(grain)
WHERE date_trunc(grain, local_date) < date_trunc(grain, frontier)
GROUP BY ALL
