-- The days that the report covers.
SELECT DATE '2024-10-01' AS first_day, DATE '2024-10-31' AS last_day
