-- Sessions and campaigns by their current channel and their channel under the drafted rules.
-- uses: session_channels
WITH drafted AS (
    SELECT DISTINCT ON (max_session_id)
        cid, channel_group3 AS current_channel, coalesce(channel, 'Unmatched') AS draft_channel
    FROM session_channels
    LEFT JOIN channel_rule_drafts
        ON token <> ''
        AND channel IS NOT NULL
        AND contains(cid, nullif(unless_token, '')) IS NOT TRUE
        AND CASE match_kind
            WHEN 'prefix' THEN starts_with(cid, token)
            WHEN 'contains' THEN contains(cid, token)
            WHEN 'suffix' THEN ends_with(cid, token)
        END
    ORDER BY priority NULLS LAST, rule_id
)
SELECT current_channel, draft_channel, count(*) AS sessions, count(DISTINCT cid) AS campaigns
FROM drafted
GROUP BY ALL
