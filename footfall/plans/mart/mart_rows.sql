-- Consolidated events, paired with their session's cart additions and their device's purchase days.
-- uses: consolidated_events, cart_add_index, purchase_history
WITH settled AS (
    SELECT
        * REPLACE (
            if(unique_session_id IS NULL OR biz_type = 'unknown', 'B2C', biz_type) AS biz_type,
            if(unique_session_id IS NULL, 'LOGOUT', min(login_status) OVER session) AS login_status
        ),
        count(*) OVER instant AS simultaneous
    FROM consolidated_events AS own
    WINDOW
        session AS (PARTITION BY unique_session_id),
        instant AS (
            PARTITION BY max_event_timestamp_micros, app_instance_id, event_name,
                event_date, own.biz_type, platform, product_division
        )
)
SELECT
    settled.event_date,
    settled.event_date::TIMESTAMP AS event_date_form,
    max_event_timestamp_micros,
    country_cd,
    biz_type,
    platform,
    settled.channel_group3,
    if(
        event_name IN ('viewing_cart', 'viewing_checkout'),
        coalesce(cart.product_division, 'Others'),
        settled.product_division
    ) AS product_division,
    event_name,
    webview_event_name,
    app_instance_id,
    unique_session_id,
    app_open_user_engagement,
    transaction_id,
    login_status,
    revenue,
    if(event_name IN ('purchase', 'ecommerce_purchase'), simultaneous, NULL) AS purchase_count,
    bought.event_date AS event_date_t3,
    cart.atc_time AS atc_time_t2,
    (max_event_timestamp_micros - min_event_timestamp_micros) / 1e7 AS timespenttotal
FROM settled
LEFT JOIN cart_add_index AS cart USING (event_date, unique_session_id, biz_type)
LEFT JOIN purchase_history AS bought USING (app_instance_id, platform, biz_type)
