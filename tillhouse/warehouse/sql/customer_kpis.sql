WITH spending AS (
    SELECT customer_id, sum(net_revenue) AS spent, count(DISTINCT order_id) AS valid_orders
    FROM valid_lines
    GROUP BY customer_id
)
SELECT
    customer_id, first_name, last_name, segment, country,
    total_orders, first_order_date, last_order_date, customer_lifespan_days,
    coalesce(spent, 0)::DECIMAL(32, 2) AS lifetime_value,
    round(((spent * 1000)::HUGEINT // valid_orders)::DECIMAL(34, 0) * 0.001, 2)::DECIMAL(32, 2)
        AS avg_order_value,
    purchase_frequency_monthly
FROM dim_customers
JOIN customer_activity USING (customer_id)
LEFT JOIN spending USING (customer_id)
