-- The days on which each device bought.
SELECT DISTINCT app_instance_id, event_date
FROM app_events
WHERE lower(event_name) IN ('purchase', 'ecommerce_purchase') AND app_instance_id IS NOT NULL
