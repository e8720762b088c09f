-- The first cart addition per day, session, business type, division and channel.
-- uses: consolidated_events
SELECT
    event_date, unique_session_id, biz_type, product_division, channel_group3,
    min(max_event_timestamp_micros) AS atc_time
FROM consolidated_events
WHERE event_name IN ('add_to_cart', 'add_to_cart_click')
GROUP BY ALL
