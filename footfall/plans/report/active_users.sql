-- Active devices of each segment's day, week and month.
-- uses: daily_mart
WITH activity AS (
    SELECT DISTINCT
        event_date, biz_type, platform, event_date_wau, event_date_mau,
        if(event_name = 'user_engagement', app_instance_id, NULL) AS device
    FROM daily_mart
)
SELECT DISTINCT
    * EXCLUDE (device),
    count(DISTINCT device) OVER by_day AS adobe_app_active_user,
    if(platform IS NULL, NULL, count(DISTINCT device) OVER by_week) AS adobe_app_weekly_active_user,
    if(platform IS NULL, NULL, count(DISTINCT device) OVER by_month) AS adobe_app_monthly_active_user
FROM activity
WINDOW
    by_day AS (PARTITION BY biz_type, platform, event_date),
    by_week AS (PARTITION BY biz_type, platform, event_date_wau),
    by_month AS (PARTITION BY biz_type, platform, event_date_mau)
