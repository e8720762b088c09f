SELECT CASE WHEN event_date >= '2024-10-01' THEN 'live'
            WHEN event_date >= '2022-10-01' AND line_items IS NOT NULL
                 AND event_name IN ('purchase', 'ecommerce_purchase') THEN 'live'
            ELSE 'archive' END AS tier,
       event_date,
       count(*) AS event_rows,
       count(DISTINCT app_instance_id) AS devices,
       count(DISTINCT max_session_id) AS sessions
FROM app_events
GROUP BY ALL
