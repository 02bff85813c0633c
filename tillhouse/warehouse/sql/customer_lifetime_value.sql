SELECT customer_id, lifetime_value, avg_order_value FROM customer_kpis
