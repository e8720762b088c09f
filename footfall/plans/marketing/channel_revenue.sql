-- Sessions, orders and revenue per day and channel, each order once.
-- uses: session_facts, order_facts
WITH entries AS (
    SELECT session_date AS event_date, channel_group3 AS channel, max_session_id AS session FROM session_facts
    UNION ALL BY NAME
    SELECT order_date AS event_date, coalesce(channel_group3, 'Direct') AS channel, transaction_id, revenue AS amount
    FROM order_facts
    LEFT JOIN session_facts USING (max_session_id)
)
SELECT
    event_date,
    coalesce(channel, 'Total') AS channel_group3,
    count(session) AS sessions,
    count(transaction_id) AS orders,
    coalesce(sum(amount), 0)::BIGINT AS revenue,
    avg(amount) AS average_order
FROM entries
GROUP BY event_date, ROLLUP (channel)
