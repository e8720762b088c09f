-- What the mart rows of each session and day have in common.
-- uses: daily_mart, cart_add_index
WITH days AS (
    SELECT DISTINCT
        unique_session_id, event_date, channel_group3, biz_type, login_status,
        unique_session_id IS NOT NULL AND 0 < count(*)
            FILTER (event_name IN ('session_start', 'app_open') AND timespenttotal = 0)
            OVER (PARTITION BY unique_session_id) AS started,
        first_open_visit IS NOT NULL AS first_opened
    FROM daily_mart
)
SELECT days.*, count(product_division)::INTEGER AS cart_divisions, min(atc_time) AS atc_time
FROM days
LEFT JOIN cart_add_index USING (unique_session_id, event_date, biz_type)
GROUP BY ALL
