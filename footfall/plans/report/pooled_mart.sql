-- Every mart row twice: under its own division and under ALL.
-- uses: daily_mart
SELECT
    * REPLACE (unnest([product_division, 'ALL']) AS product_division),
    unique_session_id AS session,
    app_instance_id AS device,
    app_open_user_engagement = '1' AS engaged,
    event_name IN ('purchase', 'ecommerce_purchase') AS bought
FROM daily_mart
