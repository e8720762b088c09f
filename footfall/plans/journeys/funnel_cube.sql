-- Sessions, devices and conversion for every subset of four dimensions.
-- uses: session_facts
SELECT
    grouping(month_key, platform, biz_type, channel_group3)::INTEGER AS pooled,
    month_key, platform, biz_type, channel_group3,
    count(*) AS sessions,
    count(DISTINCT app_instance_id) AS devices,
    count(*) FILTER (engaged) AS engaged,
    count(*) FILTER (viewed) AS viewed,
    count(*) FILTER (added) AS added,
    count(*) FILTER (ordered) AS ordered,
    count(*) FILTER (ordered) / count(*) AS conversion
FROM (SELECT *, session_date[:7] AS month_key FROM session_facts)
GROUP BY CUBE (month_key, platform, biz_type, channel_group3)
HAVING count(*) > 0
