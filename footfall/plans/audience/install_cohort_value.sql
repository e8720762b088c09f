-- uses: session_facts, order_facts
WITH installs AS (
    SELECT app_instance_id, event_date::DATE AS installed, max_session_id
    FROM app_events
    WHERE app_instance_id IS NOT NULL AND lower(event_name) IN
        ('first_open', 'app_open_first_time', 'install_referrer_new', 'install_referrer')
    QUALIFY row_number() OVER (
        PARTITION BY app_instance_id
        ORDER BY event_date, max_event_timestamp_micros, max_session_id NULLS LAST) = 1
)
SELECT strftime(installed, '%Y-%m') AS cohort_month,
       coalesce(s.channel_group3, 'Direct') AS channel_group3,
       horizon_days,
       count(DISTINCT i.app_instance_id) AS devices,
       count(DISTINCT o.app_instance_id) AS buyers,
       count(o.transaction_id) AS orders,
       coalesce(sum(o.revenue), 0)::BIGINT AS revenue,
       coalesce(sum(o.revenue), 0) / count(DISTINCT i.app_instance_id) AS revenue_per_device
FROM (SELECT *, unnest([7, 30, 90, 365]) AS horizon_days FROM installs) AS i
LEFT JOIN session_facts AS s ON s.max_session_id = i.max_session_id
LEFT JOIN order_facts AS o ON o.app_instance_id = i.app_instance_id
    AND o.order_date::DATE BETWEEN installed AND installed + horizon_days - 1
WHERE installed + horizon_days - 1 <= (SELECT max(event_date)::DATE FROM app_events)
GROUP BY 1, 2, 3
