-- The first campaign of each session in the window.
-- uses: window_log, campaign_channels
SELECT DISTINCT ON (max_session_id) max_session_id, cid, channel_group3
FROM window_log
JOIN campaign_channels USING (cid)
WHERE max_session_id IS NOT NULL
ORDER BY max_event_time_est NULLS LAST, cid
