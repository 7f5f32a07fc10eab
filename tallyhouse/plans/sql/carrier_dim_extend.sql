-- Which row gets which id is free; here, as in the job, ids follow the code lists.
WITH unseen AS (
    SELECT carrier_codes,
           if(strpos(carrier_codes, ',') > 1, string_split(carrier_codes, ','), [carrier_codes])
               AS codes
    FROM (SELECT carrier_codes FROM feed_rows EXCEPT SELECT carrier_codes FROM carrier_dim)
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
)
SELECT carrier_codes, coalesce(carrier_name, 'Unknown - Unknown') AS carrier_name,
       (SELECT coalesce(max(carrier_sid), 0) FROM carrier_dim)
           + row_number() OVER (ORDER BY carrier_codes) AS carrier_sid
FROM unseen LEFT JOIN elected USING (carrier_codes)
