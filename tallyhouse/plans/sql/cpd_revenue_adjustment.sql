WITH zoned AS (
    SELECT *, CASE WHEN platform_timezone IN (SELECT name FROM pg_timezone_names())
                   THEN platform_timezone ELSE 'UTC' END AS zone
    FROM hourly_fact
), localised AS (
    SELECT *, timezone(zone, timezone('UTC', utc_timestamp)) AS local_time FROM zoned
), terms AS (
    SELECT * FROM line_item_history
    QUALIFY row_number() OVER (
        PARTITION BY line_item_nk, platform_id ORDER BY epoch DESC, history_id DESC) = 1
), cut AS (
    SELECT row_sid, platform_id, line_item_nk, tot_impressions,
           strftime(local_time, '%Y%m%d')::INT AS instance_date_sid,
           (price::DECIMAL(38,6) * 1000000)::HUGEINT AS price_micros,
           price_micros * tot_impressions // sum(tot_impressions) OVER (
               PARTITION BY platform_id, line_item_nk, local_time::DATE) AS micros
    FROM localised JOIN terms USING (line_item_nk, platform_id)
    WHERE pricing_model_code = 'CPD' AND price >= 0 AND tot_impressions > 0
)
SELECT row_sid, platform_id, line_item_nk, instance_date_sid,
       ((micros + if(row_number() OVER (day ORDER BY tot_impressions DESC, row_sid) = 1,
                     price_micros - sum(micros) OVER day, 0))::DECIMAL(30,0)
        * 0.000001)::DECIMAL(18,6) AS tot_network_cpd_revenue
FROM cut WINDOW day AS (PARTITION BY platform_id, line_item_nk, instance_date_sid)
