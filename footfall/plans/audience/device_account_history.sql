WITH moments AS (
    SELECT app_instance_id, max_event_timestamp_micros AS micros, max(user_id) AS user_id
    FROM (FROM app_events UNION ALL BY NAME FROM late_app_events)
    WHERE app_instance_id IS NOT NULL AND user_id <> ''
    GROUP BY ALL
), changes AS (
    SELECT *, user_id IS DISTINCT FROM lag(user_id) OVER timeline AS changed
    FROM moments
    WINDOW timeline AS (PARTITION BY app_instance_id ORDER BY micros)
), numbered AS (
    SELECT *, count_if(changed) OVER (PARTITION BY app_instance_id ORDER BY micros) AS version
    FROM changes
)
SELECT app_instance_id, version::INTEGER AS version, user_id,
       min(micros) AS valid_from_micros,
       max(micros) AS last_seen_micros,
       lead(min(micros)) OVER (PARTITION BY app_instance_id ORDER BY version) AS valid_to_micros
FROM numbered
GROUP BY app_instance_id, version, user_id
