-- The exact counts that the funnel rollup estimates.
-- uses: judged_log
WITH periods AS (
    SELECT *, unnest([event_date, event_date[:7], 'ALL']) AS period_key FROM judged_log WHERE is_traffic
)
SELECT
    period_key,
    platform,
    count(DISTINCT app_instance_id) FILTER (app_open_user_engagement = '1') AS visitors,
    count(DISTINCT max_session_id) FILTER (app_open_user_engagement = '1') AS shopper_visit,
    count(DISTINCT max_session_id) FILTER (
        name IN ('view_item', 'pdp_detail_view') OR lower(webview_event_name) = 'pageview_home'
    ) AS pdp_visit,
    count(DISTINCT max_session_id) FILTER (name IN ('add_to_cart', 'add_to_cart_click')) AS add_to_cart_visit,
    count(DISTINCT max_session_id) FILTER (name IN ('purchase', 'ecommerce_purchase')) AS order_visit,
    count(DISTINCT transaction_id) FILTER (name IN ('purchase', 'ecommerce_purchase')) AS orders
FROM periods
GROUP BY ALL
