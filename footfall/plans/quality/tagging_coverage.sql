-- The share of rows that carry each tag, per month, platform and event.
SELECT
    event_date[:7] AS month_key,
    platform,
    lower(event_name) AS event_name,
    count(*) AS event_rows,
    count(DISTINCT event_name) AS spellings,
    count(nullif(app_instance_id, '')) / count(*) AS device_share,
    count(nullif(max_session_id, '')) / count(*) AS session_share,
    count(nullif(user_id, '')) / count(*) AS user_share,
    count(nullif(cid, '')) / count(*) AS campaign_share,
    count(nullif(currentmode, '')) / count(*) AS mode_share,
    count(nullif(concat(line_items, item_id, line_item_id, sku, product_family), '')) / count(*) AS item_share
FROM app_events
GROUP BY ALL
