SELECT
    sales_month, order_kind,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT nullif(customer_id, '')) AS customers,
    sum(net_revenue)::DECIMAL(32, 2) AS net_revenue
FROM (
    SELECT *, CASE
        WHEN customer_id = '' THEN 'unknown'
        WHEN rank() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) = 1 THEN 'new'
        ELSE 'returning'
    END AS order_kind
    FROM valid_lines
)
GROUP BY sales_month, order_kind
