-- Every day from the log's first to its last.
SELECT unnest(generate_series(min(event_date::DATE), max(event_date::DATE), INTERVAL 1 DAY))::DATE AS today
FROM app_events
