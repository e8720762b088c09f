-- Daily notifications and those that an app start follows within an hour.
-- uses: judged_log
WITH starts AS (
    SELECT app_instance_id AS device, micros AS started FROM judged_log WHERE name IN ('session_start', 'app_open')
),
receipts AS (
    SELECT min(event_date) AS event_date, (min(started) - micros) / 1e6 AS delay
    FROM judged_log
    LEFT JOIN starts ON device = app_instance_id AND started - micros BETWEEN 1 AND 3600000000
    WHERE name IN ('notification_receive', 'fcm_notification_receive') AND app_instance_id IS NOT NULL
    GROUP BY app_instance_id, micros
)
SELECT
    event_date,
    count(*) AS receipts,
    count(delay) AS answered,
    count(delay) / count(*) AS answer_rate,
    avg(delay) AS mean_delay_seconds
FROM receipts
GROUP BY event_date
