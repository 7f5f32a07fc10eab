WITH live AS (
    SELECT table_name, partition_key, partition_value, count(*) AS active_entries,
           split_part(partition_key, ',', 1) AS key, split_part(partition_value, ',', 1) AS member
    FROM partition_status
    WHERE is_active = 1 AND partition_key IS NOT NULL AND partition_value IS NOT NULL
    GROUP BY table_name, partition_key, partition_value
), judged AS (
    SELECT *, CASE WHEN regexp_full_match(member, '\d{1,18}') THEN member::BIGINT END AS value,
           CASE WHEN ends_with(key, 'date_sid') THEN [20231030, 20240807]
                WHEN ends_with(key, 'datehour_sid') THEN [2023103000, 2024080700]
                WHEN ends_with(key, 'month_sid') THEN [20231001, 20240801] END AS cutoffs
    FROM live
)
SELECT table_name, partition_key, partition_value,
       CASE WHEN value IS NULL OR cutoffs IS NULL THEN 'unsupported'
            WHEN value < cutoffs[1] THEN 'drop' WHEN value < cutoffs[2] THEN 'archive'
            ELSE 'keep' END AS action,
       active_entries
FROM judged
