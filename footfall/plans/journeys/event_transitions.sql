-- Which event follows which within sessions.
-- uses: judged_log
WITH steps AS (
    SELECT DISTINCT max_session_id, micros, name FROM judged_log WHERE is_traffic AND max_session_id IS NOT NULL
),
pairs AS (
    SELECT
        max_session_id,
        name AS from_event,
        lead(name) OVER in_order AS to_event,
        (lead(micros) OVER in_order - micros) / 1e6 AS seconds
    FROM steps
    WINDOW in_order AS (PARTITION BY max_session_id ORDER BY micros, name)
)
SELECT
    from_event,
    to_event,
    count(*) AS transitions,
    count(DISTINCT max_session_id) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS share,
    avg(seconds) AS mean_seconds
FROM pairs
GROUP BY from_event, to_event
