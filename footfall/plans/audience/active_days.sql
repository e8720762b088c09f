-- The days and platforms on which each device was active.
SELECT DISTINCT event_date::DATE AS day, platform, app_instance_id AS device
FROM app_events
WHERE lower(event_name) = 'user_engagement' AND app_instance_id IS NOT NULL
