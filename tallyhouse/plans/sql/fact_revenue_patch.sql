WITH latest_patches AS (
    SELECT * FROM revenue_patches
    QUALIFY row_number() OVER (PARTITION BY row_sid ORDER BY adjusted_at DESC, patch_id DESC) = 1
)
SELECT row_sid, patch_id, utc_date_sid, utc_hour_sid, platform_timezone, platform_id,
       tot_impressions,
       if(p.patch_id IS NULL, f.tot_publisher_revenue, p.tot_publisher_revenue) AS tot_publisher_revenue,
       if(p.patch_id IS NULL, f.tot_network_revenue, p.tot_network_revenue) AS tot_network_revenue,
       if(p.patch_id IS NULL, f.tot_publisher_cpd_revenue, p.tot_publisher_cpd_revenue) AS tot_publisher_cpd_revenue,
       if(p.patch_id IS NULL, f.tot_network_cpd_revenue, p.tot_network_cpd_revenue) AS tot_network_cpd_revenue,
       if(p.patch_id IS NULL, f.tot_spend, p.tot_spend) AS tot_spend
FROM hourly_fact f LEFT JOIN latest_patches p USING (row_sid)
