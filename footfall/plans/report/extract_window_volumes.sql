-- The rows behind each planned run.
WITH runs AS (
    SELECT *, (extract_startdate - INTERVAL 2 YEARS)::DATE AS lookback_start, extract_enddate - 1 AS lookback_end
    FROM extract_params
),
dated AS (SELECT event_date::DATE AS day, max_session_id, event_name FROM app_events)
SELECT
    run_id,
    lookback_start,
    lookback_end,
    count(day) AS window_rows,
    count(DISTINCT max_session_id) AS window_sessions,
    (
        SELECT count(*)
        FROM dated AS earlier
        WHERE earlier.day BETWEEN lookback_start AND lookback_end
            AND earlier.event_name IN ('purchase', 'ecommerce_purchase')
    ) AS lookback_purchases
FROM runs
LEFT JOIN dated ON day BETWEEN extract_startdate AND extract_enddate
GROUP BY run_id, lookback_start, lookback_end
