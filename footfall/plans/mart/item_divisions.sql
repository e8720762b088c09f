-- The division of each item of the product events.
-- uses: item_events, code_divisions
SELECT DISTINCT item, coalesce(product_division, 'Others') AS product_division
FROM item_events
LEFT JOIN code_divisions USING (item)
