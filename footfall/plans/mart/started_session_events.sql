-- The traffic of sessions whose start was logged.
-- uses: window_log
SELECT event_date, max_event_timestamp_micros, app_instance_id, max_session_id, platform, event_name
FROM window_log
WHERE is_traffic AND max_session_id IS NOT NULL
QUALIFY bool_or(event_name IN ('session_start', 'app_open')) OVER (PARTITION BY max_session_id)
