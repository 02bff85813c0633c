SELECT DISTINCT ON (product_id) product_id, product_name, category, unit_price
FROM clean_order_items JOIN clean_orders USING (order_id)
ORDER BY product_id, order_date DESC, order_item_id DESC
