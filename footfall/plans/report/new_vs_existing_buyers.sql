-- Buying devices with and without a purchase in the two years before.
-- uses: pooled_mart
WITH judged AS (
    SELECT
        *,
        (event_date_t3 < event_date AND event_date_t3::DATE >= event_date::DATE - INTERVAL 2 YEARS) IS TRUE AS recent
    FROM pooled_mart
)
SELECT
    event_date, biz_type, platform, product_division,
    count(DISTINCT device) FILTER (bought AND purchase_count = 1 AND NOT recent) AS adobe_app_new_ordered_visitor,
    count(DISTINCT device) FILTER (bought AND (purchase_count > 1 OR recent)) AS adobe_app_exist_ordered_visitor
FROM judged
GROUP BY ALL
