-- Each buyer's purchase days over the log and the late deliveries.
SELECT
    event_date,
    platform,
    if(currentmode = 'b2b', 'SMB', if(store_id IS NULL, 'B2C', 'EPP')) AS biz_type,
    app_instance_id,
    count(DISTINCT max_event_time_pst) AS event_count
FROM (SELECT * FROM app_events UNION ALL BY NAME SELECT * FROM late_app_events)
WHERE event_name IN ('purchase', 'ecommerce_purchase') AND line_items IS NOT NULL
GROUP BY ALL
