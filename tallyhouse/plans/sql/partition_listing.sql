WITH live AS (
    SELECT DISTINCT table_name, partition_key, partition_value,
           string_split(partition_key, ',') AS keys
    FROM partition_status
    WHERE is_active = 1 AND partition_key IS NOT NULL AND partition_value IS NOT NULL
), members AS (
    SELECT *, string_split(partition_value, ',')[key_position] AS member
    FROM (SELECT *, generate_subscripts(keys, 1)::INT AS key_position FROM live)
)
SELECT table_name, partition_key, partition_value, key_position,
       trim(keys[key_position], ' ') AS key_name,
       if(member LIKE '''%''', member[2:-2], member) AS key_value,
       CASE WHEN regexp_full_match(member, '\d{1,18}') THEN member::BIGINT END AS number_value
FROM members
