WITH advertisers AS (
    SELECT * FROM line_item_history
    QUALIFY row_number() OVER (
        PARTITION BY advertiser_account_nk, platform_id ORDER BY epoch DESC, history_id DESC) = 1
), clocked AS (
    SELECT 'instance_datehour_sid' AS partition_key, timezone AS zone_name, f.*
    FROM hourly_fact f JOIN platform_dim USING (platform_id)
    UNION ALL
    SELECT 'advt_datehour_sid', advertiser_timezone, f.*
    FROM hourly_fact f JOIN advertisers USING (advertiser_account_nk, platform_id)
), zoned AS (
    SELECT *,
           CASE WHEN zone_name IN (SELECT name FROM pg_timezone_names())
                THEN zone_name ELSE 'UTC' END AS zone
    FROM clocked
), hours AS (
    SELECT partition_key,
           strftime(timezone(zone, timezone('UTC', utc_timestamp)), '%Y%m%d%H')::BIGINT
               AS partition_value,
           max(if(loaded_at < '2024-10-20', 1, 2)) AS last_run,
           sum(COLUMNS('^tot_'))::DECIMAL(28,6), count(*)::DECIMAL(28,6) AS rowcount
    FROM zoned GROUP BY partition_key, partition_value
)
SELECT partition_key, partition_value, metric, metric_value,
       max(last_run) OVER (PARTITION BY partition_key, partition_value // 100) AS run_no
FROM hours UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS('^tot_|^rowcount')))
