SELECT DISTINCT order_id, product_id FROM valid_lines WHERE product_id <> ''
