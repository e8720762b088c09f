-- One row per order.
-- uses: judged_log, logged_amounts
WITH purchases AS (
    SELECT *, micros = min(micros) OVER (PARTITION BY transaction_id) AS is_first
    FROM judged_log
    WHERE name IN ('purchase', 'ecommerce_purchase') AND transaction_id IS NOT NULL
)
SELECT
    transaction_id,
    min(event_date) AS order_date,
    min(micros) AS order_micros,
    min(app_instance_id) FILTER (is_first) AS app_instance_id,
    min(max_session_id) FILTER (is_first) AS max_session_id,
    min(platform) FILTER (is_first) AS platform,
    max(amount)::BIGINT AS revenue
FROM purchases
LEFT JOIN logged_amounts USING (value)
GROUP BY transaction_id
