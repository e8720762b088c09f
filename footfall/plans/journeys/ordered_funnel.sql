-- Sessions that take the funnel's steps in order, each at its first time not before the last step.
-- uses: judged_log
WITH times AS (
    SELECT
        min(event_date) AS session_date,
        min(micros) FILTER (app_open_user_engagement = '1') AS visited,
        list(micros) FILTER (
            name IN ('view_item', 'pdp_detail_view') OR lower(webview_event_name) = 'pageview_home'
        ) AS views,
        list(micros) FILTER (name IN ('add_to_cart', 'add_to_cart_click')) AS additions,
        list(micros) FILTER (name = 'viewing_cart') AS carts,
        list(micros) FILTER (name IN (
            'viewing_checkout', 'checkout_progress', 'cart_shipping_info', 'pay_now', 'begin_checkout',
            'add_shipping_info', 'checkout_started_order_details'
        )) AS checkouts,
        list(micros) FILTER (name IN ('purchase', 'ecommerce_purchase')) AS purchases
    FROM judged_log
    WHERE max_session_id IS NOT NULL
    GROUP BY max_session_id
),
step_2 AS (SELECT *, list_min([t FOR t IN views IF t >= visited]) AS viewed FROM times WHERE visited IS NOT NULL),
step_3 AS (SELECT *, list_min([t FOR t IN additions IF t >= viewed]) AS added FROM step_2),
step_4 AS (SELECT *, list_min([t FOR t IN carts IF t >= added]) AS saw_cart FROM step_3),
step_5 AS (SELECT *, list_min([t FOR t IN checkouts IF t >= saw_cart]) AS checked_out FROM step_4),
step_6 AS (SELECT *, list_min([t FOR t IN purchases IF t >= checked_out]) AS bought FROM step_5),
steps AS (
    SELECT
        session_date,
        unnest([1, 2, 3, 4, 5, 6]) AS step,
        unnest([visited, viewed, added, saw_cart, checked_out, bought]) AS reached
    FROM step_6
)
SELECT
    session_date,
    step,
    count(reached) AS sessions,
    count(reached) / nullif(lag(count(reached)) OVER (PARTITION BY session_date ORDER BY step), 0) AS step_rate
FROM steps
GROUP BY session_date, step
