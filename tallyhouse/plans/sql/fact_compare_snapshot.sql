WITH visible AS (
    SELECT *, utc_date_sid::BIGINT * 100 + utc_hour_sid AS partition_value,
           if(loaded_at < '2024-10-20', 1, 2) AS run_no
    FROM hourly_fact
    QUALIFY run_no = min(run_no) OVER (PARTITION BY utc_date_sid, utc_hour_sid)
), hours AS (
    SELECT partition_value, run_no, sum(COLUMNS('^tot_'))::DECIMAL(28,6),
           count(*)::DECIMAL(28,6) AS rowcount
    FROM visible GROUP BY partition_value, run_no
)
SELECT 'hourly_fact' AS table_name, 'utc_datehour_sid' AS partition_key, partition_value, metric,
       metric_value, 'master' AS source_name, run_no
FROM hours UNPIVOT INCLUDE NULLS (
    metric_value FOR metric IN (COLUMNS(* EXCLUDE (partition_value, run_no))))
