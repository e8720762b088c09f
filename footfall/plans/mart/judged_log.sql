-- Every logged row with short names for its keys and with what it shows by itself.
SELECT
    *,
    max_event_timestamp_micros AS micros,
    lower(event_name) AS name,
    event_name NOT IN ('notification_receive', 'fcm_notification_receive', 'notification_dismiss') AS is_traffic,
    (
        name = 'login'
        OR acct_type = 'brand_account'
        OR regexp_matches(max_event_params, '(?s)acc(oun)?t.*type.*brand.*account')
        OR regexp_matches(max_event_params, '(?s)loggedin.status, \{null, null, true\}')
        OR contains(max_event_params, 'forcelogin=true')
    ) IS TRUE AS shows_login,
    CASE
        WHEN currentmode = 'b2b' THEN 'SMB'
        WHEN store_id IS NOT NULL OR contains(cid, 'epp') OR contains(utm_campaign, 'epp') THEN 'EPP'
        WHEN regexp_matches(max_event_params, 'store_name[^\n]') THEN 'EPP'
        WHEN currentmode = 'b2c' THEN 'B2C'
        ELSE 'unknown'
    END AS own_biz_type
FROM app_events
