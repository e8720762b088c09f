-- The window's traffic with each row's own login evidence and business type.
-- uses: window_log
SELECT
    event_date, max_event_timestamp_micros, app_instance_id, max_session_id, event_name,
    if(shows_login, 'LOGIN', NULL) AS login_status,
    own_biz_type AS biz_type
FROM window_log
WHERE is_traffic
