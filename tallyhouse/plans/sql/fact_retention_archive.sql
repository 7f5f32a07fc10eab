SELECT utc_date_sid,
       CASE WHEN utc_date_sid < 20241005 THEN 'dropped' WHEN utc_date_sid < 20241022 THEN 'archive'
            ELSE 'live' END AS location,
       count(*) FILTER (utc_date_sid >= 20241005) AS row_count,
       (sum(tot_impressions) FILTER (utc_date_sid >= 20241005))::BIGINT AS tot_impressions,
       (sum(tot_spend) FILTER (utc_date_sid >= 20241005))::DECIMAL(28,6) AS tot_spend
FROM hourly_fact GROUP BY utc_date_sid
