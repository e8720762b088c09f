-- Every set of two to four items that enough baskets hold.
-- uses: shopped_items
WITH RECURSIVE
contents AS (
    SELECT DISTINCT transaction_id AS basket, item FROM shopped_items WHERE action = 'buy' AND basket IS NOT NULL
),
members AS (
    SELECT *, count(DISTINCT basket) OVER () AS total, count(*) OVER (PARTITION BY item) AS own FROM contents
),
subsets AS (
    SELECT basket, total, [item] AS items, own / total AS chance FROM members
    UNION ALL
    SELECT basket, total, list_append(items, item), chance * own / total
    FROM subsets
    JOIN members USING (basket, total)
    WHERE item > items[-1] AND len(items) < 4
)
SELECT
    array_to_string(items, ',') AS item_set,
    len(items)::INTEGER AS set_size,
    count(*) AS baskets,
    count(*) / total / max(chance) AS lift
FROM subsets
WHERE len(items) > 1
GROUP BY items, total
HAVING count(*) >= greatest(2, total / 2000)
