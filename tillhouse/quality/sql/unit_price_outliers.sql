SELECT order_item_id, product_id, unit_price, median_price, CASE
    WHEN unit_price <= 0 THEN 'not_positive'
    WHEN unit_price > 3 * median_price THEN 'high'
    WHEN 3 * unit_price < median_price THEN 'low'
END AS reason
FROM clean_order_items
LEFT JOIN (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM clean_order_items
    WHERE unit_price > 0
    GROUP BY product_id
) USING (product_id)
WHERE product_id <> '' AND reason IS NOT NULL
