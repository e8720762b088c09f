-- Sessions per funnel step, day and platform.
-- uses: judged_log
SELECT
    event_date,
    platform,
    count(DISTINCT max_session_id) FILTER (app_open_user_engagement = '1') AS shopper_visit,
    count(DISTINCT max_session_id) FILTER (app_open_user_engagement = '0') AS bounce,
    count(DISTINCT max_session_id) FILTER (
        name IN ('view_item', 'pdp_detail_view') OR lower(webview_event_name) = 'pageview_home'
    ) AS pdp_visit,
    count(DISTINCT max_session_id) FILTER (name IN ('add_to_cart', 'add_to_cart_click')) AS add_to_cart_visit,
    count(DISTINCT max_session_id) FILTER (name IN (
        'viewing_checkout', 'checkout_progress', 'cart_shipping_info', 'pay_now', 'begin_checkout',
        'add_shipping_info', 'checkout_started_order_details'
    )) AS checkout_page_visit,
    count(DISTINCT max_session_id) FILTER (name IN ('purchase', 'ecommerce_purchase')) AS order_visit
FROM judged_log
WHERE is_traffic
GROUP BY ALL
