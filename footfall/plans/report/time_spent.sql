-- The mean, over mart rows, of the length of properly started sessions.
-- uses: pooled_mart, consolidated_events
WITH started AS (
    SELECT unique_session_id AS session
    FROM consolidated_events
    WHERE min_event_timestamp_micros = max_event_timestamp_micros
        AND event_name IN ('session_start', 'app_open')
),
timed AS (
    SELECT
        event_date, biz_type, platform, product_division,
        max(round(timespenttotal * 1e7)::BIGINT) OVER (PARTITION BY session, event_date, biz_type, platform) AS micros
    FROM pooled_mart
    SEMI JOIN started USING (session)
    WHERE platform IS NOT NULL
)
SELECT * EXCLUDE (micros), round_even(sum(micros) / (count(micros) * 1e7), 0)::BIGINT AS time_spent
FROM timed
GROUP BY ALL
