-- Active devices and stickiness per calendar period.
-- uses: active_days
WITH periods AS (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM active_days),
counts AS (
    SELECT
        grain, date_trunc(grain, day)::DATE AS period_start, platform,
        count(DISTINCT device) AS active_devices,
        count(*) AS device_days
    FROM periods
    GROUP BY ALL
)
SELECT
    *,
    device_days / (active_devices * ((period_start + ('1 ' || grain)::INTERVAL)::DATE - period_start)) AS stickiness
FROM counts
