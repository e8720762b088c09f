-- Each traffic event once, under its lower-case name.
-- uses: judged_log
SELECT DISTINCT
    event_date, max_event_timestamp_micros, app_instance_id, max_session_id, platform,
    name AS event_name, transaction_id
FROM judged_log
WHERE is_traffic
