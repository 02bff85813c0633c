-- Every raw line with its place among the versions of its key, and its readable values.
SELECT
    *,
    coalesce(trim(order_item_id, ' '), '') AS key_value,
    row_number() OVER (
        PARTITION BY trim(order_item_id, ' ')
        ORDER BY loaded_at DESC, order_id DESC NULLS LAST, product_id DESC NULLS LAST,
            product_name DESC NULLS LAST, category DESC NULLS LAST, quantity DESC NULLS LAST,
            unit_price DESC NULLS LAST, order_item_id DESC
    ) AS place,
    try_cast(regexp_extract(quantity, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT) AS units,
    try_cast(round(try_cast(
        regexp_extract(unit_price, '^[[:space:]]*([+-]?\d+(\.\d+)?)[[:space:]]*$', 1)
    AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) AS price
FROM raw_order_items
