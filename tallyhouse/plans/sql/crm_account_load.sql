WITH joined AS (
    SELECT * REPLACE (
        CASE WHEN billing_address IS NOT NULL
             THEN concat(billing_address.street, ' ', billing_address.city, ' ',
                         billing_address.postal_code, ' ', billing_address.country)
        END AS billing_address)
    FROM crm_accounts
), cleaned AS (
    SELECT account_id, parent_id, advertiser_account_nk, is_active,
           nullif(replace(regexp_replace(
               COLUMNS(* EXCLUDE (account_id, parent_id, advertiser_account_nk, is_active)),
               '\r\n|[\r\n\t]', ' ', 'g'), chr(0), ''), '')
    FROM joined
), stripped AS (
    SELECT * REPLACE (
        trim(employees, ' ') AS employees, trim(annual_revenue, ' ') AS annual_revenue,
        trim(discount_pct, ' ') AS discount_pct, trim(created_date, ' ') AS created_date,
        trim(renewal_date, ' ') AS renewal_date)
    FROM cleaned
)
SELECT account_id, parent_id, advertiser_account_nk, account_name, is_active, billing_address,
       CASE WHEN regexp_full_match(employees, '-?\d+') THEN try_cast(employees AS INT) END
           AS employees,
       CASE WHEN regexp_full_match(annual_revenue, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(annual_revenue AS DECIMAL(18,2)) END AS annual_revenue,
       CASE WHEN regexp_full_match(discount_pct, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(discount_pct AS DECIMAL(5,2)) END AS discount_pct,
       CASE WHEN regexp_full_match(created_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}\+0000')
            THEN try_strptime(created_date[:23], '%Y-%m-%dT%H:%M:%S.%g') END AS created_date,
       CASE WHEN regexp_full_match(renewal_date, '\d{4}-\d\d-\d\d')
            THEN try_strptime(renewal_date, '%Y-%m-%d') END AS renewal_date,
       description
FROM stripped
