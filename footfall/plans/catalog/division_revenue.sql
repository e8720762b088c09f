-- Daily revenue per division, each order shared equally among its items.
-- uses: order_facts, shopped_items, code_divisions
WITH contents AS (SELECT DISTINCT transaction_id, item FROM shopped_items WHERE action = 'buy'),
shares AS (
    SELECT *, coalesce(revenue, 0) / count(*) OVER (PARTITION BY transaction_id) AS share
    FROM order_facts
    LEFT JOIN contents USING (transaction_id)
    LEFT JOIN code_divisions USING (item)
)
SELECT
    order_date,
    coalesce(product_division, 'Others') AS product_division,
    count(DISTINCT transaction_id) AS orders,
    count(item) AS item_count,
    sum(share) AS revenue
FROM shares
GROUP BY ALL
