-- Monthly credit per channel when an order's touches share it equally.
-- uses: order_touches
WITH shares AS (SELECT *, 1 / count(*) OVER (PARTITION BY transaction_id) AS share FROM order_touches)
SELECT
    order_date[:7] AS month_key,
    channel_group3,
    count(DISTINCT transaction_id) AS touched_orders,
    sum(share) AS order_credit,
    sum(share * coalesce(revenue, 0)) AS revenue_credit
FROM shares
GROUP BY ALL
