-- Each cart addition with its session's next purchase within 1,800 seconds.
-- uses: judged_log
WITH purchases AS (
    SELECT max_session_id AS session, micros AS bought FROM judged_log WHERE name IN ('purchase', 'ecommerce_purchase')
)
SELECT max_session_id, micros AS added_micros, min(bought) AS purchase_micros
FROM judged_log
LEFT JOIN purchases ON session = max_session_id AND bought - micros BETWEEN 0 AND 1800000000
WHERE name IN ('add_to_cart', 'add_to_cart_click') AND max_session_id IS NOT NULL
GROUP BY ALL
