SELECT customer_id, first_name, last_name, segment, lifetime_value, avg_order_value
FROM customer_kpis
