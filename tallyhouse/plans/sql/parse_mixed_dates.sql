SELECT account_id,
       CASE WHEN regexp_full_match(last_activity, '\d{4}-\d\d-\d\d_([01]\d|2[0-3])( UTC)?')
            THEN try_strptime(last_activity[:13], '%Y-%m-%d_%H')
            WHEN regexp_full_match(last_activity, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_strptime(last_activity, '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(last_activity, '\d{4}-\d\d-\d\d')
            THEN try_strptime(last_activity, '%Y-%m-%d') END AS activity_time,
       CASE WHEN activity_time IS NULL THEN NULL WHEN last_activity[11] = '_' THEN 'hour'
            WHEN last_activity[11] = ' ' THEN 'second' ELSE 'day' END AS matched_format
FROM crm_accounts
