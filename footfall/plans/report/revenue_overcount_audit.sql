-- Revenue summed over mart rows against the same orders counted once.
-- uses: daily_mart
WITH priced AS (
    SELECT *, row_number() OVER (PARTITION BY event_date, biz_type, transaction_id) = 1 AS is_first
    FROM daily_mart
    WHERE revenue IS NOT NULL
)
SELECT
    event_date,
    biz_type,
    count(*) AS revenue_rows,
    sum(revenue)::BIGINT AS reported_revenue,
    count(DISTINCT transaction_id) AS transactions,
    sum(revenue) FILTER (is_first)::BIGINT AS single_revenue,
    reported_revenue / nullif(single_revenue, 0) AS inflation
FROM priced
GROUP BY event_date, biz_type
