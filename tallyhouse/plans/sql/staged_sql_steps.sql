WITH publishers AS (
    SELECT platform_id, currency, publisher_account_nk,
           sum(tot_spend)::DECIMAL(28,6) AS publisher_spend
    FROM hourly_fact
    WHERE utc_date_sid BETWEEN 20241001 AND 20241031
      AND platform_id IS NOT NULL AND tot_spend IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (sum(publisher_spend) OVER (PARTITION BY platform_id, currency))::DECIMAL(28,6)
           AS platform_spend,
       publisher_spend::DOUBLE / nullif(platform_spend, 0)::DOUBLE AS spend_share
FROM publishers
