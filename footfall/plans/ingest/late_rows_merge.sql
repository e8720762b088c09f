-- The log and the deliveries together, keeping only the newest version of each event.
SELECT * EXCLUDE (delivered_at)
FROM (SELECT * FROM app_events UNION ALL BY NAME SELECT * FROM late_app_events)
QUALIFY 1 = rank() OVER (
    PARTITION BY app_instance_id, max_event_timestamp_micros, event_name, transaction_id
    ORDER BY delivered_at DESC NULLS LAST, delivery_id DESC NULLS LAST
)
