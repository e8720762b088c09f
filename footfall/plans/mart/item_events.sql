-- The items of each product event: its own list, read as far as the row's longest list goes.
-- uses: window_log
WITH list_of (name, number, is_native) AS (
    VALUES
    ('ecommerce_purchase', 1, true),
    ('add_to_cart', 2, true),
    ('carousel_item_click', 2, true),
    ('carousel_item_view', 2, true),
    ('pdp_detail_view', 2, true),
    ('view_item', 2, true),
    ('add_to_cart_click', 3, true),
    ('buy_now', 3, true),
    ('webview_event', 4, false),
    ('web_analytics_event', 5, false)
),
product_events AS (
    SELECT *, [string_split(text, ',') FOR text IN [line_items, item_id, line_item_id, sku, product_family]] AS lists
    FROM window_log
    LEFT JOIN list_of USING (name)
    WHERE is_native OR lower(webview_event_name) = 'pageview_home'
),
positions AS (
    SELECT *, unnest(generate_series(1, list_max([len(list) FOR list IN lists]))) AS place
    FROM product_events
)
SELECT DISTINCT
    max_event_timestamp_micros,
    event_name,
    app_instance_id,
    if(number IS NULL, url, lists[number][place]) AS item
FROM positions
