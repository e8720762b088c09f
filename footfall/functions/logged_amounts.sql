-- The amount of every logged value that has one.
WITH numbers AS (
    SELECT DISTINCT value, trim(replace(value, ',', ''), ' ') AS digits FROM app_events
)
SELECT value, round(try_cast(digits AS DECIMAL(38, 18)))::HUGEINT AS amount
FROM numbers
WHERE regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND abs(amount) < 1000000000000000
