-- Each device's volume, busiest minute and busiest day.
-- uses: judged_log
WITH minutes AS (
    SELECT
        app_instance_id,
        count(*) OVER (
            PARTITION BY app_instance_id ORDER BY micros RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
        ) AS burst
    FROM (SELECT DISTINCT app_instance_id, micros, event_name FROM judged_log)
),
volumes AS (SELECT app_instance_id, count(*) AS event_count, max(burst) AS peak_minute FROM minutes GROUP BY ALL),
days AS (SELECT app_instance_id, event_date, count(DISTINCT max_session_id) AS sessions FROM app_events GROUP BY ALL),
busiest AS (SELECT app_instance_id, max(sessions) AS peak_daily_sessions FROM days GROUP BY ALL)
SELECT
    app_instance_id,
    event_count,
    event_count / sum(event_count) OVER () AS event_share,
    peak_minute,
    peak_daily_sessions,
    peak_minute >= 30 OR peak_daily_sessions >= 20 AS suspect
FROM volumes
JOIN busiest USING (app_instance_id)
