-- The first campaign of each session in the whole log.
-- uses: campaign_channels
SELECT DISTINCT ON (max_session_id) max_session_id, cid, channel_group3
FROM app_events
JOIN campaign_channels USING (cid)
ORDER BY max_event_time_est NULLS LAST, cid
