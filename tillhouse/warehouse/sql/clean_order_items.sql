-- The quoted label is the stand-in for a blank category.
SELECT
    key_value AS order_item_id,
    trim(order_id, ' ') AS order_id,
    coalesce(trim(product_id, ' '), '') AS product_id,
    trim(product_name, ' ') AS product_name,
    if(trim(category, ' ') <> '', trim(category, ' '), 'sin categoría') AS category,
    units AS quantity,
    coalesce(price, 0)::DECIMAL(10, 2) AS unit_price
FROM line_versions
WHERE key_value <> '' AND place = 1 AND trim(order_id, ' ') <> '' AND units > 0
