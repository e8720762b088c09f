-- Each session's campaign, business type, login and last event time.
-- uses: session_facts, session_campaigns, judged_log
WITH logins AS (SELECT max_session_id, bool_or(shows_login) AS logged_in FROM judged_log GROUP BY ALL)
SELECT
    max_session_id, cid, session_facts.channel_group3, biz_type,
    if(logged_in, 'LOGIN', 'LOGOUT') AS login_status,
    end_micros AS last_micros
FROM session_facts
JOIN logins USING (max_session_id)
LEFT JOIN session_campaigns USING (max_session_id)
