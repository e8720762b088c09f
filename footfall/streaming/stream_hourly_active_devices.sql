-- Active devices in hours that start every 15 minutes.
-- uses: judged_log
WITH windows AS (
    SELECT (floor(micros / 900000000)::BIGINT - unnest([0, 1, 2, 3])) * 900000000 AS window_start_micros, *
    FROM judged_log
    WHERE name = 'user_engagement' AND app_instance_id IS NOT NULL
)
SELECT window_start_micros, platform, count(DISTINCT app_instance_id) AS active_devices
FROM windows
GROUP BY ALL
