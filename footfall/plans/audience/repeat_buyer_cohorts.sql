-- Buyers by month of first purchase, and the days until their second.
-- uses: buying_days
WITH devices AS (
    SELECT list(event_date::DATE ORDER BY event_date) AS days FROM buying_days GROUP BY app_instance_id
),
gaps AS (SELECT strftime(days[1], '%Y-%m') AS cohort_month, days[2] - days[1] AS gap FROM devices)
SELECT
    cohort_month,
    count(*) AS buyers,
    count(gap) AS repeat_buyers,
    count(*) FILTER (gap <= 30) AS within_30,
    count(*) FILTER (gap <= 365) AS within_365,
    median(gap) AS median_gap
FROM gaps
GROUP BY cohort_month
