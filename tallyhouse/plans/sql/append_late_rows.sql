SELECT utc_date_sid,
       count(*) FILTER (NOT loaded_at >= utc_timestamp + INTERVAL 24 HOUR) AS first_rows,
       count(*) FILTER (loaded_at >= utc_timestamp + INTERVAL 24 HOUR) AS appended_rows,
       sum(tot_impressions)::BIGINT AS tot_impressions,
       sum(tot_spend)::DECIMAL(28,6) AS tot_spend
FROM hourly_fact GROUP BY ALL
