-- Late deliveries by the days that they took and by what they do to the log.
WITH logged AS (
    SELECT DISTINCT (app_instance_id, max_event_timestamp_micros, event_name, transaction_id) AS event FROM app_events
)
SELECT
    (delivered_at::DATE - event_date::DATE)::INTEGER AS days_late,
    count(*) AS deliveries,
    count(*) - count(event) AS unlogged,
    count(*) FILTER (lower(event_name) IN ('purchase', 'ecommerce_purchase')) AS purchases
FROM late_app_events
LEFT JOIN logged
    ON event IS NOT DISTINCT FROM (app_instance_id, max_event_timestamp_micros, event_name, transaction_id)
GROUP BY ALL
