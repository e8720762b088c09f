-- Each day's visits against the same weekday of the four weeks before.
-- uses: log_calendar
WITH grid AS (SELECT today AS visit_date, unnest(['iOS', 'Android']) AS platform FROM log_calendar),
engaged AS (
    SELECT event_date::DATE AS visit_date, platform, max_session_id FROM app_events WHERE app_open_user_engagement = '1'
),
visits AS (
    SELECT visit_date, platform, count(DISTINCT max_session_id) AS shopper_visit
    FROM grid
    LEFT JOIN engaged USING (visit_date, platform)
    GROUP BY ALL
),
compared AS (
    SELECT visits.*, if(count(earlier.visit_date) = 4, median(earlier.shopper_visit), NULL) AS baseline
    FROM visits
    LEFT JOIN visits AS earlier
        ON earlier.platform = visits.platform AND visits.visit_date - earlier.visit_date IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT
    *,
    shopper_visit / nullif(baseline, 0) AS ratio,
    if(baseline >= 10, CASE WHEN ratio >= 2 THEN 'spike' WHEN ratio <= 0.5 THEN 'drop' ELSE 'normal' END, 'unknown') AS verdict
FROM compared
