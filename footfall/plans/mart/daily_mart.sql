-- The mart rows with month and week keys and their session's first-open rows of the day.
-- uses: mart_rows
SELECT
    *,
    event_date[:7] AS event_date_mau,
    event_date[:4] || '-W' || week(event_date::DATE) AS event_date_wau,
    nullif(
        count(*) FILTER (contains(event_name, 'first_open') OR contains(event_name, 'app_open_first_time'))
            OVER (PARTITION BY unique_session_id, event_date),
        0
    )::INTEGER AS first_open_visit
FROM mart_rows
