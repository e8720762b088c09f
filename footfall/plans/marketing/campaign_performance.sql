-- The sessions that each campaign opened, with their funnel, orders and revenue.
-- uses: session_campaigns, session_facts, order_facts
SELECT
    cid,
    session_campaigns.channel_group3,
    count(DISTINCT max_session_id) AS sessions,
    count(DISTINCT session_facts.app_instance_id) AS devices,
    count(DISTINCT max_session_id) FILTER (engaged) AS engaged,
    count(DISTINCT max_session_id) FILTER (viewed) AS viewed,
    count(DISTINCT max_session_id) FILTER (added) AS added,
    count(DISTINCT max_session_id) FILTER (ordered) AS ordered,
    count(transaction_id) AS orders,
    coalesce(sum(revenue), 0)::BIGINT AS revenue
FROM session_campaigns
JOIN session_facts USING (max_session_id)
LEFT JOIN order_facts USING (max_session_id)
GROUP BY ALL
