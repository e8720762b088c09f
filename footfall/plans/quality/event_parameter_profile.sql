-- The entries and values of each parameter, per event.
WITH found AS (
    SELECT
        lower(event_name) AS event_name,
        unnest(regexp_extract_all(max_event_params, '\{\w+, \{[^,{}]*, [^,{}]*, [^{}]*\}\}')) AS entry
    FROM app_events
),
slots AS (
    SELECT event_name, unnest(regexp_extract(entry, '(?s)\{(.*?), \{(.*?), (.*?), (.*)\}\}', ['param_key', 'a', 'b', 'c']))
    FROM found
),
tallies AS (
    SELECT
        event_name, param_key,
        coalesce(nullif(c, 'null'), nullif(a, 'null'), nullif(b, 'null')) AS value,
        count(*) AS seen
    FROM slots
    GROUP BY ALL
)
SELECT
    event_name,
    param_key,
    sum(seen)::BIGINT AS entries,
    count(value) AS distinct_values,
    first(value ORDER BY seen DESC, value) FILTER (value IS NOT NULL) AS top_value
FROM tallies
GROUP BY ALL
