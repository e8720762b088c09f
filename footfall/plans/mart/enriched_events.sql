-- The traffic, once per item, with channel, division and order.
-- uses: window_log, item_events, item_divisions, session_channels, order_revenue
SELECT
    'COUNTRY_A' AS country_cd,
    logged.max_event_timestamp_micros,
    min_event_timestamp_micros,
    platform,
    name AS event_name,
    lower(webview_event_name) AS webview_event_name,
    event_date,
    logged.app_instance_id,
    max_session_id AS unique_session_id,
    app_open_user_engagement,
    coalesce(channel_group3, 'Direct') AS channel_group3,
    coalesce(product_division, 'Others') AS product_division,
    revenue,
    order_revenue.transaction_id,
    max_session_start_time,
    max_session_end_time,
    if(shows_login, 'LOGIN', NULL) AS login_status,
    own_biz_type AS biz_type
FROM window_log AS logged
LEFT JOIN session_channels USING (max_session_id)
LEFT JOIN order_revenue USING (transaction_id, user_id)
LEFT JOIN item_events AS listed
    ON listed.max_event_timestamp_micros = micros
    AND listed.app_instance_id = logged.app_instance_id
    AND lower(listed.event_name) = name
LEFT JOIN item_divisions USING (item)
WHERE is_traffic
