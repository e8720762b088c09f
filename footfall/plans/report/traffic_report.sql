-- All measures side by side. Device measures show on Total rows only, some of them only for ALL.
-- uses: funnel_counts, visitor_counts, new_vs_existing_buyers, active_users, time_spent
WITH measures AS (
    SELECT event_date, biz_type, platform, product_division, channel_group3,
        max(COLUMNS(* EXCLUDE (event_date, biz_type, platform, product_division, channel_group3)))
    FROM (
        SELECT * FROM funnel_counts
        UNION ALL BY NAME SELECT *, 'Total' AS channel_group3 FROM visitor_counts
        UNION ALL BY NAME SELECT *, 'Total' AS channel_group3 FROM new_vs_existing_buyers
        UNION ALL BY NAME SELECT *, 'Total' AS channel_group3 FROM time_spent
        UNION ALL BY NAME SELECT *, 'Total' AS channel_group3, 'ALL' AS product_division FROM active_users
    )
    GROUP BY ALL
),
cells AS (
    SELECT *, channel_group3 = 'Total' AS is_total, is_total AND product_division = 'ALL' AS is_grand
    FROM measures
)
SELECT
    event_date AS event_date_local, 'COUNTRY_A' AS country_cd, biz_type, platform, product_division,
    '' AS channel_group1, '' AS channel_group2, channel_group3,
    if(is_grand, app_install, 0) AS app_install,
    shopper_visit, shopper_visit AS dot_com_visit, shopper_visit AS entry, bounce, pdp_visit,
    add_to_cart_visit, cart_page_visit, checkout_page_visit, order_visit, orders, revenue,
    if(is_total, adobe_app_total_unique_visitor, 0) AS adobe_app_total_unique_visitor,
    if(is_grand, adobe_app_active_user, 0) AS adobe_app_active_user,
    if(is_grand, adobe_app_monthly_active_user, 0) AS adobe_app_monthly_active_user,
    if(is_grand, adobe_app_weekly_active_user, 0) AS adobe_app_weekly_active_user,
    if(is_grand, adobe_app_new_active_user, 0) AS adobe_app_new_active_user,
    if(is_total, adobe_app_login_unique_visitor, 0) AS adobe_app_login_unique_visitor,
    if(is_total, adobe_app_ordered_unique_visitor, 0) AS adobe_app_ordered_unique_visitor,
    if(is_total, adobe_app_login_ordered_visitor, 0) AS adobe_app_login_ordered_visitor,
    if(is_grand, adobe_app_new_ordered_visitor, 0) AS adobe_app_new_ordered_visitor,
    if(is_grand, adobe_app_exist_ordered_visitor, 0) AS adobe_app_exist_ordered_visitor,
    if(is_total, time_spent, 0) AS time_spent
FROM cells
