-- The log's and the dashboard's visits, by day and by how they agree.
WITH logged AS (
    SELECT max_session_id, min(event_date::DATE) AS log_date FROM app_events WHERE max_session_id IS NOT NULL GROUP BY ALL
),
shown AS (
    SELECT session_id, min(visit_date) AS shown_date, count(*) AS shown_rows, sum(order_total) AS shown_total
    FROM dashboard_visits
    GROUP BY session_id, if(session_id IS NULL, visit_id, NULL)
)
SELECT
    coalesce(log_date, shown_date) AS report_date,
    CASE
        WHEN log_date = shown_date THEN 'matched'
        WHEN log_date <> shown_date THEN 'date_differs'
        WHEN log_date IS NOT NULL THEN 'log_only'
        WHEN session_id IS NOT NULL THEN 'dashboard_only'
        ELSE 'untagged'
    END AS status,
    count(*) AS visits,
    coalesce(sum(shown_rows), 0)::BIGINT AS dashboard_rows,
    coalesce(sum(shown_total), 0)::DECIMAL(24, 2) AS dashboard_total
FROM logged
FULL JOIN shown ON session_id = max_session_id
GROUP BY ALL
