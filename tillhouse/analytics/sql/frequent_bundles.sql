WITH RECURSIVE totals AS (
    SELECT count(DISTINCT order_id) AS baskets FROM basket_members
), occurrences AS (
    SELECT order_id, [product_id] AS bundle FROM basket_members
    UNION ALL
    SELECT order_id, list_append(bundle, product_id)
    FROM occurrences JOIN basket_members USING (order_id)
    WHERE product_id > bundle[-1]
    QUALIFY count(*) OVER (PARTITION BY bundle, product_id)
        >= (SELECT greatest(5, (baskets + 999) // 1000) FROM totals)
)
SELECT
    bundle, len(bundle)::INT AS bundle_size, count(*) AS bundle_orders,
    count(*) / (SELECT baskets FROM totals) AS support
FROM occurrences
WHERE len(bundle) > 1
GROUP BY bundle
