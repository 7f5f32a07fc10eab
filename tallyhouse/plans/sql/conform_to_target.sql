SELECT CASE WHEN regexp_full_match(spend, '-?\d+(\.\d+)?')
            THEN try_cast(spend AS DECIMAL(10,2)) END AS tot_spend,
       try_cast(requests AS SMALLINT) AS tot_requests, NULL::BIGINT AS tot_viewable,
       platform_id::VARCHAR AS platform_id, country_code, dataset_serial,
       (spend IS NOT NULL AND tot_spend IS NULL)::INT
           + (requests IS NOT NULL AND tot_requests IS NULL)::INT AS failed_casts
FROM feed_rows
