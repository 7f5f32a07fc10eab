WITH steps AS (
    SELECT bucket_start, least(bucket_start + INTERVAL 3 DAY, TIMESTAMP '2024-11-05') AS bucket_end
    FROM range(TIMESTAMP '2024-09-29', TIMESTAMP '2024-11-05', INTERVAL 3 DAY) AS r(bucket_start)
)
SELECT p.platform_id, bucket_start, bucket_end, count(row_sid) AS row_count,
       coalesce(sum(tot_impressions), 0)::BIGINT AS tot_impressions,
       coalesce(sum(tot_spend), 0)::DECIMAL(28,6) AS tot_spend
FROM (SELECT * FROM platform_dim, steps) p
LEFT JOIN hourly_fact f
  ON f.platform_id = p.platform_id AND utc_timestamp >= bucket_start AND utc_timestamp < bucket_end
GROUP BY ALL
