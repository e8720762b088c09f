-- The hundred busiest campaign ids and item codes that no rule claims.
-- uses: campaign_channels, code_divisions
WITH lists AS (
    SELECT event_date, max_session_id, unnest([line_items, item_id, line_item_id, sku, product_family]) AS list
    FROM app_events
),
sightings AS (
    SELECT 'campaign' AS kind, cid AS raw_value, event_date, max_session_id
    FROM app_events
    JOIN campaign_channels USING (cid)
    WHERE channel_group3 = 'Other External Campaign'
    UNION ALL
    SELECT 'item', item, event_date, max_session_id
    FROM (SELECT *, unnest(string_split(list, ',')) AS item FROM lists)
    JOIN code_divisions USING (item)
    WHERE product_division = 'Others'
),
counts AS (
    SELECT kind, raw_value, count(DISTINCT max_session_id) AS sessions, min(event_date) AS first_date
    FROM sightings
    WHERE max_session_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    kind,
    row_number() OVER (PARTITION BY kind ORDER BY sessions DESC, raw_value)::INTEGER AS place,
    raw_value, sessions, first_date
FROM counts
QUALIFY place <= 100
