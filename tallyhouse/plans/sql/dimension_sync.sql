WITH first_run AS (
    SELECT * FROM line_item_history WHERE epoch <= 7000
    QUALIFY row_number() OVER (
        PARTITION BY line_item_nk, platform_id ORDER BY epoch DESC, history_id DESC) = 1
), source AS (
    SELECT * FROM line_item_history
    QUALIFY row_number() OVER (
        PARTITION BY line_item_nk, platform_id ORDER BY epoch DESC, history_id DESC) = 1
), changed AS (
    SELECT * FROM source
    WHERE epoch >= (SELECT coalesce(max(epoch), 0) FROM first_run)
      AND (SELECT max(epoch) FROM source) != (SELECT coalesce(max(epoch), 0) FROM first_run)
)
SELECT history_id, sync_run, line_item_nk, platform_id, version_no, epoch, advertiser_account_nk,
       line_item_name, pricing_model_code, price, start_date::TIMESTAMP AS start_date,
       end_date::TIMESTAMP AS end_date
FROM (SELECT *, 1 AS sync_run FROM first_run ANTI JOIN changed USING (line_item_nk, platform_id)
      UNION ALL SELECT *, 2 FROM changed)
