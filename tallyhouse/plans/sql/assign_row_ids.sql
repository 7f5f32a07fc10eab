WITH numbered AS (
    SELECT dataset_serial, platform_id, ad_unit_nk, line_item_nk,
           sum(impressions)::BIGINT AS tot_impressions,
           row_number() OVER (ORDER BY dataset_serial, platform_id NULLS FIRST,
                                       ad_unit_nk NULLS FIRST, line_item_nk NULLS FIRST) AS k
    FROM feed_rows GROUP BY dataset_serial, platform_id, ad_unit_nk, line_item_nk
)
SELECT * EXCLUDE (k),
       (SELECT coalesce(max(row_sid), 0) FROM hourly_fact) + k AS rising_sid,
       (SELECT coalesce(min(row_sid), 0) FROM hourly_fact) - k AS falling_sid
FROM numbered
