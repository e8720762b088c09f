-- Devices that installed, removed, visited, logged in or bought.
-- uses: pooled_mart
SELECT
    event_date, biz_type, platform, product_division,
    count(DISTINCT device) FILTER (
        event_name IN ('first_open', 'app_open_first_time', 'install_referrer_new', 'install_referrer')
    ) AS app_install,
    count(DISTINCT device) FILTER (event_name = 'app_remove') AS app_uninstall,
    count(DISTINCT device) FILTER (engaged) AS adobe_app_total_unique_visitor,
    count(DISTINCT device) FILTER (engaged AND login_status = 'LOGIN') AS adobe_app_login_unique_visitor,
    count(DISTINCT device) FILTER (event_name = 'user_engagement' AND first_open_visit > 0) AS adobe_app_new_active_user,
    count(DISTINCT device) FILTER (bought) AS adobe_app_ordered_unique_visitor,
    count(DISTINCT device) FILTER (bought AND login_status = 'LOGIN') AS adobe_app_login_ordered_visitor
FROM pooled_mart
GROUP BY ALL
