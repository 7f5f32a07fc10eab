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
)
SELECT rs_utc_hour, ((position + 9) // 10)::INT AS round_no, was_known,
       (SELECT count(*) FROM hourly_fact WHERE utc_timestamp = rs_utc_hour) AS fact_rows,
       greatest(count(*) OVER () - (position + 9) // 10 * 10, 0) AS pending_after
FROM pending
