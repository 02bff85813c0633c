SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY valid_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY lifetime_value) - 1) // count(*) OVER ())::INT AS value_score
FROM (
    SELECT
        customer_id,
        (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
        count(DISTINCT order_id) AS valid_orders,
        sum(net_revenue)::DECIMAL(32, 2) AS lifetime_value
    FROM valid_lines
    WHERE customer_id <> ''
    GROUP BY customer_id
)
