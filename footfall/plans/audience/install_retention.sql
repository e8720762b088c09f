-- Each install week's devices that are active in each later week of their own.
-- uses: active_days
WITH installs AS (
    SELECT app_instance_id AS device, min(event_date::DATE) AS install_day
    FROM app_events
    WHERE lower(event_name) IN ('first_open', 'app_open_first_time', 'install_referrer_new', 'install_referrer')
        AND app_instance_id IS NOT NULL
    GROUP BY ALL
),
cohorts AS (
    SELECT
        *,
        date_trunc('week', install_day)::DATE AS cohort_week,
        count(*) OVER (PARTITION BY date_trunc('week', install_day)) AS cohort_size
    FROM installs
)
SELECT
    cohort_week,
    ((day - install_day) // 7)::INTEGER AS week_number,
    cohort_size,
    count(DISTINCT device) AS retained,
    count(DISTINCT device) / cohort_size AS retention
FROM cohorts
JOIN active_days USING (device)
WHERE day >= install_day
GROUP BY cohort_week, week_number, cohort_size
