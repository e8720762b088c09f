-- Each purchase day of a device, with the one before it.
-- uses: buying_days
SELECT
    *,
    lag(event_date) OVER (PARTITION BY app_instance_id ORDER BY event_date) AS previous_date,
    if(previous_date::DATE >= event_date::DATE - INTERVAL 2 YEARS, 'existing', 'new') AS buyer_status
FROM buying_days
