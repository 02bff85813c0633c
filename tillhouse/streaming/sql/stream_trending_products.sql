WITH windowed AS (
    SELECT
        loaded_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start,
        clean_order_items.product_id, clean_order_items.quantity
    FROM clean_order_items
    JOIN line_versions ON key_value = clean_order_items.order_item_id AND place = 1
)
SELECT
    window_start, product_id, sum(quantity)::BIGINT AS units,
    dense_rank() OVER (PARTITION BY window_start ORDER BY units DESC)::INT AS units_rank
FROM windowed
GROUP BY window_start, product_id
QUALIFY units_rank <= 5
