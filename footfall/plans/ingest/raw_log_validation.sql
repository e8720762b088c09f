-- Each day's rows, repeats and defects.
-- uses: logged_amounts
WITH unrepeated AS (
    SELECT event_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM app_events) GROUP BY ALL
),
logged AS (SELECT *, lower(event_name) IN ('purchase', 'ecommerce_purchase') AS bought FROM app_events)
SELECT
    event_date,
    count(*) AS total_rows,
    count(*) - max(distinct_rows) AS repeated_rows,
    count(*) - count(nullif(event_name, '')) AS no_name,
    count(*) - count(nullif(app_instance_id, '')) AS no_device,
    count(*) - count(nullif(max_session_id, '')) AS no_session,
    count(*) - count(*) FILTER (platform IN ('iOS', 'Android')) AS odd_platform,
    count(*) FILTER (min_event_timestamp_micros > max_event_timestamp_micros) AS start_after_event,
    count(*) FILTER (bought AND transaction_id IS NULL) AS no_transaction,
    count(logged.value) FILTER (bought AND amount IS NULL) AS bad_amount
FROM logged
JOIN unrepeated USING (event_date)
LEFT JOIN logged_amounts USING (value)
GROUP BY event_date
