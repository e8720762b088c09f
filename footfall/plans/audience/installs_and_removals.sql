-- Daily installs and removals, and the devices whose latest change so far is an install.
-- uses: judged_log
WITH changes AS (
    SELECT event_date, platform, app_instance_id AS device, micros, name = 'app_remove' AS removes
    FROM judged_log
    WHERE name IN ('first_open', 'app_open_first_time', 'install_referrer_new', 'install_referrer', 'app_remove')
        AND app_instance_id IS NOT NULL
),
days AS (
    SELECT
        event_date,
        platform,
        count(DISTINCT device) FILTER (NOT removes) AS app_install,
        count(DISTINCT device) FILTER (removes) AS app_uninstall
    FROM changes
    GROUP BY ALL
),
states AS (
    SELECT days.*, arg_max(removes, (changes.event_date, micros, removes)) AS removed
    FROM days
    JOIN changes ON changes.platform IS NOT DISTINCT FROM days.platform AND changes.event_date <= days.event_date
    GROUP BY days.event_date, days.platform, app_install, app_uninstall, device
)
SELECT * EXCLUDE (removed), count(*) FILTER (NOT removed) AS installed_base
FROM states
GROUP BY ALL
