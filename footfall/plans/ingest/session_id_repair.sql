WITH moments AS (
    SELECT DISTINCT app_instance_id, max_event_timestamp_micros AS micros, max_session_id
    FROM app_events
    WHERE app_instance_id <> ''
), nearest AS (
    SELECT e.app_instance_id AS device, e.micros, d.max_session_id AS donor, e.micros - d.micros AS gap
    FROM moments AS e JOIN moments AS d USING (app_instance_id)
    WHERE coalesce(e.max_session_id, '') = '' AND d.max_session_id <> '' AND abs(gap) <= 1800000000
    QUALIFY row_number() OVER (PARTITION BY device, e.micros ORDER BY abs(gap), d.micros, donor) = 1
)
SELECT event_date, max_event_timestamp_micros, app_instance_id, event_name,
       coalesce(nullif(e.max_session_id, ''), donor) AS max_session_id,
       CASE WHEN e.max_session_id <> '' THEN 'logged' WHEN donor IS NULL THEN 'none'
            ELSE 'inferred' END AS basis,
       gap AS gap_micros
FROM app_events AS e
LEFT JOIN nearest ON device = app_instance_id AND micros = CASE
    WHEN e.max_session_id <> '' THEN NULL
    WHEN event_name IN ('notification_receive', 'fcm_notification_receive', 'notification_dismiss')
    THEN NULL
    ELSE max_event_timestamp_micros END
