-- Distinct enriched events, with login spread over devices and business type over sessions.
-- uses: enriched_events
WITH devices AS (
    SELECT app_instance_id, max(login_status) AS device_status FROM enriched_events GROUP BY ALL
),
sessions AS (
    SELECT unique_session_id, max(biz_type) FILTER (biz_type IN ('EPP', 'SMB')) AS imposed
    FROM enriched_events
    GROUP BY ALL
)
SELECT DISTINCT enriched_events.* REPLACE (
    coalesce(device_status, 'LOGOUT') AS login_status,
    coalesce(imposed, biz_type) AS biz_type
)
FROM enriched_events
LEFT JOIN devices USING (app_instance_id)
LEFT JOIN sessions USING (unique_session_id)
