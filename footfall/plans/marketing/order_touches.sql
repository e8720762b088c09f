-- Each order with every campaign touch of its device in the 720 hours before, or with none.
-- uses: judged_log, campaign_channels, order_facts
WITH touches AS (
    SELECT DISTINCT app_instance_id AS device, micros AS touch_micros, cid, channel_group3
    FROM judged_log
    JOIN campaign_channels USING (cid)
)
SELECT transaction_id, order_date, cid, coalesce(channel_group3, 'Direct') AS channel_group3, touch_micros, revenue
FROM order_facts
LEFT JOIN touches ON device = app_instance_id AND order_micros - touch_micros BETWEEN 0 AND 720 * 3600000000
