-- Each device's visits, where a pause of over 1,800 seconds starts a new one.
-- uses: judged_log
WITH pauses AS (
    SELECT *, micros - lag(micros) OVER (PARTITION BY app_instance_id ORDER BY micros) AS pause
    FROM judged_log
    WHERE is_traffic AND app_instance_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY app_instance_id ORDER BY micros) AS visit
    FROM pauses
)
SELECT
    app_instance_id,
    min(micros) AS start_micros,
    max(micros) AS end_micros,
    count(DISTINCT micros) AS instants,
    count(DISTINCT max_session_id) AS logged_sessions
FROM numbered
GROUP BY app_instance_id, visit
