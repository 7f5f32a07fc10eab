SELECT utc_date_sid, utc_hour_sid, platform_timezone,
       row_number() OVER (ORDER BY utc_date_sid DESC, utc_hour_sid DESC, platform_timezone DESC)
           AS work_order,
       count(*) AS row_count, count(DISTINCT ad_unit_nk) AS distinct_ad_units,
       count(*) FILTER (ad_unit_nk IS NULL) AS null_ad_units
FROM hourly_fact
WHERE NOT EXISTS (
    SELECT 1 FROM partition_status
    WHERE table_name = 'mart.hourly_fact' AND is_active = 1 AND row_count >= 0
      AND partition_value = utc_date_sid || ',' || utc_hour_sid || ',''' || platform_timezone || '''')
GROUP BY utc_date_sid, utc_hour_sid, platform_timezone
