WITH RECURSIVE rooted AS (
    SELECT account_id, account_id AS root_account_id, 0 AS depth FROM crm_accounts
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT account_id FROM crm_accounts)
    UNION ALL
    SELECT child.account_id, root_account_id, depth + 1
    FROM crm_accounts child JOIN rooted ON child.parent_id = rooted.account_id
), owners AS (
    SELECT advertiser_account_nk, min(account_id) AS account_id FROM crm_accounts GROUP BY ALL
)
SELECT root_account_id, currency, count(DISTINCT account_id) AS accounts, max(depth) AS max_depth,
       count(*) AS row_count, sum(tot_spend)::DECIMAL(28,6) AS tot_spend
FROM hourly_fact JOIN owners USING (advertiser_account_nk) LEFT JOIN rooted USING (account_id)
GROUP BY ALL
