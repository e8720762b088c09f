-- Each buyer's purchase days from two years before the window to the day before its end.
-- uses: report_window
SELECT
    event_date,
    platform,
    if(currentmode = 'b2b', 'SMB', if(store_id IS NULL, 'B2C', 'EPP')) AS biz_type,
    app_instance_id,
    count(DISTINCT max_event_time_pst) AS event_count
FROM app_events
JOIN report_window ON event_date::DATE >= first_day - INTERVAL 2 YEARS AND event_date::DATE < last_day
WHERE event_name IN ('purchase', 'ecommerce_purchase') AND line_items IS NOT NULL
GROUP BY ALL
