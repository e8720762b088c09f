-- Every session's channel, with unpaid traffic told apart.
-- uses: session_campaigns
WITH media AS (
    SELECT
        max_session_id,
        first(utm_medium ORDER BY max_event_time_est NULLS LAST, utm_medium) FILTER (utm_medium IS NOT NULL) AS medium
    FROM app_events
    WHERE max_session_id IS NOT NULL
    GROUP BY max_session_id
)
SELECT
    max_session_id,
    CASE
        WHEN cid IS NULL THEN if(starts_with(medium, 'organic'), 'Natural Search', 'Direct')
        WHEN channel_group3 <> 'Other External Campaign' THEN channel_group3
        WHEN starts_with(cid, 'smf-') THEN 'Social (Free and Owned)'
        WHEN starts_with(cid, 'van-') THEN 'Vanity'
        ELSE channel_group3
    END AS channel_group3,
    CASE WHEN cid IS NOT NULL THEN 'cid' WHEN medium IS NOT NULL THEN 'utm' ELSE 'none' END AS basis
FROM media
LEFT JOIN session_campaigns USING (max_session_id)
