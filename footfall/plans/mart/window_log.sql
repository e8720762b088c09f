-- The judged rows of the report's days.
-- uses: judged_log, report_window
SELECT judged_log.*
FROM judged_log
JOIN report_window ON event_date::DATE BETWEEN first_day AND last_day
