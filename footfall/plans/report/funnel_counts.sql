-- Sessions per funnel step, orders and revenue, with division and channel subtotals.
-- uses: pooled_mart
WITH cells AS (SELECT * REPLACE (unnest([channel_group3, 'Total']) AS channel_group3) FROM pooled_mart)
SELECT
    event_date, biz_type, platform, product_division, channel_group3,
    count(DISTINCT session) FILTER (engaged) AS shopper_visit,
    count(DISTINCT session) FILTER (app_open_user_engagement = '0') AS bounce,
    count(DISTINCT session) FILTER (
        event_name IN ('view_item', 'pdp_detail_view') OR webview_event_name = 'pageview_home'
    ) AS pdp_visit,
    count(DISTINCT session) FILTER (event_name IN ('add_to_cart', 'add_to_cart_click')) AS add_to_cart_visit,
    count(DISTINCT session) FILTER (
        event_name = 'viewing_cart' AND max_event_timestamp_micros >= atc_time_t2
    ) AS cart_page_visit,
    count(DISTINCT session) FILTER (event_name IN (
        'viewing_checkout', 'checkout_progress', 'cart_shipping_info', 'pay_now', 'begin_checkout',
        'add_shipping_info', 'checkout_started_order_details'
    )) AS checkout_page_visit,
    count(DISTINCT session) FILTER (bought) AS order_visit,
    count(DISTINCT transaction_id) FILTER (bought) AS orders,
    sum(coalesce(revenue, 0))::BIGINT AS revenue
FROM cells
GROUP BY ALL
