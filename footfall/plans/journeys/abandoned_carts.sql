-- Items that a device added and did not buy within 168 hours.
-- uses: shopped_items
WITH additions AS (
    SELECT app_instance_id, event_date, item, min(micros) AS added_micros, min(micros) + 168 * 3600000000 AS deadline
    FROM shopped_items
    WHERE action = 'add' AND app_instance_id IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (deadline), deadline > (SELECT max(max_event_timestamp_micros) FROM app_events) AS still_open
FROM additions
ANTI JOIN shopped_items AS later
    ON later.action = 'buy'
    AND later.app_instance_id = additions.app_instance_id
    AND later.item = additions.item
    AND later.micros BETWEEN added_micros AND deadline
