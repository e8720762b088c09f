-- One row per device.
-- uses: order_facts
WITH activity AS (
    SELECT
        app_instance_id,
        min(event_date) AS first_date,
        max(event_date) AS last_date,
        count(DISTINCT event_date) AS active_days,
        count(DISTINCT max_session_id) AS sessions,
        count(DISTINCT user_id) AS accounts,
        last(user_id ORDER BY max_event_timestamp_micros, user_id) FILTER (user_id IS NOT NULL) AS last_user_id
    FROM app_events
    WHERE app_instance_id IS NOT NULL
    GROUP BY app_instance_id
),
buying AS (
    SELECT app_instance_id, count(*) AS orders, sum(revenue) AS revenue, max(order_date::DATE) AS last_order
    FROM order_facts
    GROUP BY app_instance_id
)
SELECT
    activity.*,
    coalesce(orders, 0) AS orders,
    coalesce(revenue, 0)::BIGINT AS revenue,
    ((SELECT max(event_date::DATE) FROM app_events) - last_order)::INTEGER AS days_since_order
FROM activity
LEFT JOIN buying USING (app_instance_id)
