SELECT DISTINCT ON (customer_id) * EXCLUDE (order_id, order_date, status, discount_pct)
FROM clean_orders
ORDER BY customer_id, order_date DESC, order_id DESC
