-- Every view, cart addition and purchase, once per non-empty element of its list.
-- uses: judged_log
WITH lists AS (
    SELECT *, 'view' AS action, item_id AS list FROM judged_log WHERE name IN ('view_item', 'pdp_detail_view')
    UNION ALL SELECT *, 'add', item_id FROM judged_log WHERE name = 'add_to_cart'
    UNION ALL SELECT *, 'add', line_item_id FROM judged_log WHERE name = 'add_to_cart_click'
    UNION ALL SELECT *, 'buy', line_items FROM judged_log WHERE name IN ('purchase', 'ecommerce_purchase')
)
SELECT action, event_date, micros, app_instance_id, max_session_id, transaction_id, item
FROM (SELECT *, unnest(string_split(list, ',')) AS item FROM lists)
WHERE item <> ''
