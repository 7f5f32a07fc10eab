WITH changes AS (
    SELECT * FROM line_item_history WHERE modified_datetime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY line_item_nk, platform_id, modified_datetime
                               ORDER BY version_no DESC, history_id DESC) = 1
)
SELECT row_sid,
       CASE WHEN history_id IS NOT NULL THEN 'matched'
            WHEN f.line_item_nk IS NULL OR f.platform_id IS NULL THEN 'no_key'
            WHEN EXISTS (SELECT 1 FROM line_item_history h
                         WHERE h.line_item_nk = f.line_item_nk AND h.platform_id = f.platform_id)
            THEN 'not_yet' ELSE 'unknown' END AS outcome,
       history_id, version_no, pricing_model_code, price
FROM hourly_fact f
ASOF LEFT JOIN changes c ON c.line_item_nk = f.line_item_nk AND c.platform_id = f.platform_id
                        AND f.utc_timestamp >= c.modified_datetime
