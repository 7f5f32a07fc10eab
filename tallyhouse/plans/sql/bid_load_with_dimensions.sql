WITH usable AS (
    SELECT * FROM feed_datasets d
    WHERE NOT EXISTS (
        SELECT 1 FROM feed_datasets o
        WHERE o.feed_name = d.feed_name AND o.dataset_serial <= d.dataset_serial
          AND o.dataset_status IS DISTINCT FROM 'READY')
), winners AS (
    SELECT start_timestamp, max(dataset_serial) AS dataset_serial FROM usable
    WHERE feed_name = 'bid_hourly' AND len(data_files) > 0 GROUP BY ALL
), loaded AS (
    SELECT * FROM feed_rows JOIN winners USING (dataset_serial)
), unseen AS (
    SELECT carrier_codes,
           if(strpos(carrier_codes, ',') > 1, string_split(carrier_codes, ','), [carrier_codes])
               AS codes
    FROM (SELECT carrier_codes FROM loaded EXCEPT SELECT carrier_codes FROM carrier_dim)
    WHERE carrier_codes IS NOT NULL
), names AS (
    SELECT carrier_codes AS code, carrier_name FROM carrier_dim
    QUALIFY carrier_sid = min(carrier_sid) OVER (PARTITION BY carrier_codes)
), elected AS (
    SELECT carrier_codes, carrier_name
    FROM (SELECT carrier_codes, unnest(codes) AS code, generate_subscripts(codes, 1) AS position
          FROM unseen)
    JOIN names USING (code) WHERE carrier_name IS NOT NULL GROUP BY carrier_codes, carrier_name
    QUALIFY row_number() OVER (
        PARTITION BY carrier_codes ORDER BY count(DISTINCT code) DESC, min(position)) = 1
), carriers AS (
    SELECT code AS carrier_codes, carrier_name FROM names
    UNION ALL
    SELECT carrier_codes, coalesce(carrier_name, 'Unknown - Unknown')
    FROM unseen LEFT JOIN elected USING (carrier_codes)
)
SELECT strftime(start_timestamp, '%Y%m%d')::INT AS utc_date_sid, carrier_name,
       count(*) AS row_count, count(DISTINCT nullif(content_topics, '')) AS topic_groups,
       sum(requests)::BIGINT AS tot_requests,
       sum(impressions)::BIGINT AS tot_impressions
FROM loaded LEFT JOIN carriers USING (carrier_codes) GROUP BY ALL
