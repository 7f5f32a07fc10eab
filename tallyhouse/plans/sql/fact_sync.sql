WITH pending AS (
    SELECT m.rs_utc_hour, t.rs_utc_hour IS NOT NULL AS was_known,
           coalesce(m.has_traffic = 1 AND m.has_conv = 1
                    AND m.new_input_data = 0 AND m.needs_rs_run = 0, false) AS settled,
           CASE WHEN NOT was_known THEN if(settled, 'both', 'reload')
                WHEN settled AND m.republishing_data IS DISTINCT FROM 1
                     AND t.has_traffic = 1 AND t.has_conv = 1 THEN 'patch'
                ELSE 'reload' END AS action,
           row_number() OVER (ORDER BY m.rs_utc_hour) AS position
    FROM rollup_state m
    LEFT JOIN rollup_state t ON t.rs_utc_hour = m.rs_utc_hour AND t.store_name = 'target'
    WHERE m.store_name = 'master' AND (
        t.rs_utc_hour IS NULL
        OR m.new_input_data IS DISTINCT FROM t.new_input_data
        OR m.has_traffic IS DISTINCT FROM t.has_traffic
        OR m.has_conv IS DISTINCT FROM t.has_conv
        OR m.needs_rs_run IS DISTINCT FROM t.needs_rs_run
        OR m.republishing_data IS DISTINCT FROM t.republishing_data)
), zoned AS (
    SELECT *, CASE WHEN platform_timezone IN (SELECT name FROM pg_timezone_names())
                   THEN platform_timezone ELSE 'UTC' END AS zone
    FROM hourly_fact
), localised AS (
    SELECT *, timezone(zone, timezone('UTC', utc_timestamp)) AS local_time FROM zoned
), latest_patches AS (
    SELECT * FROM revenue_patches
    QUALIFY row_number() OVER (PARTITION BY row_sid ORDER BY adjusted_at DESC, patch_id DESC) = 1
), flagged AS (
    SELECT *,
           utc_timestamp IN (
               SELECT rs_utc_hour FROM pending WHERE position <= 10 AND action != 'patch'
           ) AS reloaded,
           EXISTS (
               SELECT 1 FROM pending
               WHERE position <= 10 AND action != 'reload'
                 AND timezone(zone, timezone('UTC', rs_utc_hour))::DATE = local_time::DATE
                 AND timezone(zone, timezone('UTC', rs_utc_hour + INTERVAL 1 HOUR))::DATE
                     > local_time::DATE
           ) AS day_closed
    FROM localised
    WHERE reloaded
       OR utc_timestamp IN (SELECT rs_utc_hour FROM rollup_state WHERE store_name = 'target')
)
SELECT f.row_sid, utc_timestamp, platform_timezone, reloaded, p.patch_id IS NOT NULL AS patched,
       if(p.patch_id IS NULL, f.tot_publisher_revenue, p.tot_publisher_revenue) AS tot_publisher_revenue,
       if(p.patch_id IS NULL, f.tot_network_revenue, p.tot_network_revenue) AS tot_network_revenue,
       if(p.patch_id IS NULL, f.tot_publisher_cpd_revenue, p.tot_publisher_cpd_revenue) AS tot_publisher_cpd_revenue,
       if(p.patch_id IS NULL, f.tot_network_cpd_revenue, p.tot_network_cpd_revenue) AS tot_network_cpd_revenue,
       if(p.patch_id IS NULL, f.tot_spend, p.tot_spend) AS tot_spend
FROM flagged f LEFT JOIN latest_patches p ON p.row_sid = f.row_sid AND day_closed
WHERE reloaded OR patched
