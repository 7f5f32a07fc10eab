SELECT platform_id, bool_or(p.epoch IS NOT NULL) AS in_dimension, max(utc_timestamp) AS latest_hour,
       max(loaded_at) AS latest_loaded_at,
       floor(epoch(TIMESTAMP '2024-11-05 00:30:00' - max(utc_timestamp)) / 3600)::BIGINT AS lag_hours
FROM hourly_fact FULL JOIN platform_dim p USING (platform_id)
WHERE platform_id IS NOT NULL GROUP BY ALL
