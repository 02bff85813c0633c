SELECT customer_id, purchase_frequency_monthly, lifetime_value FROM customer_kpis
