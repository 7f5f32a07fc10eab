WITH zoned AS (
    SELECT *, CASE WHEN platform_timezone IN (SELECT name FROM pg_timezone_names())
                   THEN platform_timezone ELSE 'UTC' END AS zone
    FROM hourly_fact
), localised AS (
    SELECT *, timezone(zone, timezone('UTC', utc_timestamp)) AS local_time FROM zoned
), latest_patches AS (
    SELECT * FROM revenue_patches
    QUALIFY row_number() OVER (PARTITION BY row_sid ORDER BY adjusted_at DESC, patch_id DESC) = 1
), patched AS (
    SELECT f.* REPLACE (
               if(p.patch_id IS NULL, f.tot_publisher_revenue, p.tot_publisher_revenue) AS tot_publisher_revenue,
               if(p.patch_id IS NULL, f.tot_network_revenue, p.tot_network_revenue) AS tot_network_revenue,
               if(p.patch_id IS NULL, f.tot_publisher_cpd_revenue, p.tot_publisher_cpd_revenue) AS tot_publisher_cpd_revenue,
               if(p.patch_id IS NULL, f.tot_network_cpd_revenue, p.tot_network_cpd_revenue) AS tot_network_cpd_revenue,
               if(p.patch_id IS NULL, f.tot_spend, p.tot_spend) AS tot_spend),
           p.patch_id, f.tot_publisher_revenue AS booked_publisher_revenue
    FROM localised f LEFT JOIN latest_patches p USING (row_sid)
)
SELECT strftime(local_time, '%Y%m01')::INT AS instance_month_sid, platform_timezone, platform_id,
       currency, count(patch_id) AS patched_rows,
       count(DISTINCT local_time::DATE) FILTER (patch_id IS NOT NULL) AS patched_days,
       sum(booked_publisher_revenue)::DECIMAL(28,6) AS old_publisher_revenue,
       sum(tot_publisher_revenue)::DECIMAL(28,6) AS tot_publisher_revenue,
       sum(tot_network_revenue)::DECIMAL(28,6) AS tot_network_revenue,
       sum(tot_spend)::DECIMAL(28,6) AS tot_spend
FROM patched GROUP BY ALL
