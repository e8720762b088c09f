-- One row per session.
-- uses: judged_log, session_campaigns
SELECT
    max_session_id,
    min(event_date) AS session_date,
    min(app_instance_id) AS app_instance_id,
    min(platform) AS platform,
    coalesce(min(channel_group3), 'Direct') AS channel_group3,
    coalesce(max(own_biz_type) FILTER (own_biz_type IN ('EPP', 'SMB')), 'B2C') AS biz_type,
    min(micros) AS start_micros,
    max(micros) AS end_micros,
    count(*) FILTER (app_open_user_engagement = '1') > 0 AS engaged,
    count(*) FILTER (name IN ('view_item', 'pdp_detail_view')) > 0 AS viewed,
    count(*) FILTER (name IN ('add_to_cart', 'add_to_cart_click')) > 0 AS added,
    count(*) FILTER (name IN ('purchase', 'ecommerce_purchase')) > 0 AS ordered
FROM judged_log
LEFT JOIN session_campaigns USING (max_session_id)
WHERE max_session_id IS NOT NULL
GROUP BY max_session_id
