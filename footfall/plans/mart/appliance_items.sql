-- The items that the appliance rule claims, with the division that they get.
-- uses: item_events, code_divisions
SELECT DISTINCT item, product_division
FROM item_events
JOIN code_divisions USING (item)
WHERE fits_appliance
