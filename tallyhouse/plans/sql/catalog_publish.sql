SELECT utc_date_sid, count(*) AS row_count,
       sum(tot_impressions)::BIGINT AS tot_impressions,
       sum(tot_spend)::DECIMAL(28,6) AS tot_spend
FROM hourly_fact GROUP BY ALL
