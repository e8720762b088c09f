-- Daily orders and revenue, each order on its first day at its greatest amount.
-- uses: logged_amounts
WITH priced AS (
    SELECT min(event_date) AS order_date, max(amount) AS amount
    FROM app_events
    LEFT JOIN logged_amounts USING (value)
    WHERE event_name = 'ecommerce_purchase' AND transaction_id IS NOT NULL
    GROUP BY transaction_id
)
SELECT
    order_date,
    count(*) AS orders,
    count(*) - count(amount) AS unpriced_orders,
    coalesce(sum(amount), 0)::BIGINT AS revenue
FROM priced
GROUP BY order_date
