-- Devices active in the 1, 7 and 30 days up to each day.
-- uses: active_days, log_calendar
SELECT
    today AS activity_date,
    count(DISTINCT device) FILTER (today = day) AS active_1d,
    count(DISTINCT device) FILTER (today - day < 7) AS active_7d,
    count(DISTINCT device) AS active_30d
FROM log_calendar
LEFT JOIN active_days ON day BETWEEN today - 29 AND today
GROUP BY today
