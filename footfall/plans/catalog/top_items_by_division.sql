-- The ten most viewed items of each month and division.
-- uses: shopped_items, code_divisions
WITH items AS (
    SELECT
        event_date[:7] AS month_key,
        item,
        count(DISTINCT max_session_id) FILTER (action = 'view') AS view_sessions,
        count(DISTINCT max_session_id) FILTER (action = 'add') AS add_sessions,
        count(DISTINCT max_session_id) FILTER (action = 'buy') AS order_sessions
    FROM shopped_items
    GROUP BY ALL
)
SELECT
    month_key,
    product_division,
    row_number() OVER (PARTITION BY month_key, product_division ORDER BY view_sessions DESC, item)::INTEGER AS place,
    item, view_sessions, add_sessions, order_sessions
FROM items
JOIN code_divisions USING (item)
WHERE view_sessions > 0
QUALIFY place <= 10
