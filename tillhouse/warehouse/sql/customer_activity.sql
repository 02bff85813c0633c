-- Decimals divide into doubles here, so quotients are cut after three places and then rounded.
SELECT
    customer_id,
    count(*) AS total_orders,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    (last_order_date - first_order_date)::INT AS customer_lifespan_days,
    round(total_orders * 30000 // nullif(customer_lifespan_days, 0) * 0.001, 2)::DECIMAL(22, 2)
        AS purchase_frequency_monthly
FROM clean_orders
GROUP BY customer_id
