-- Each order with its latest touch.
-- uses: order_touches
SELECT DISTINCT ON (transaction_id) * EXCLUDE (order_date)
FROM order_touches
ORDER BY touch_micros DESC, cid
