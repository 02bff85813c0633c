WITH aged AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_day
    FROM valid_lines
    WHERE customer_id <> ''
), cells AS (
    SELECT
        strftime(first_day, '%Y-%m') AS cohort_month,
        date_diff('month', first_day, order_date)::INT AS months_since,
        count(DISTINCT customer_id) AS active_customers,
        sum(net_revenue)::DECIMAL(32, 2) AS net_revenue
    FROM aged
    GROUP BY ALL
)
SELECT
    cohort_month, months_since,
    max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size,
    active_customers, active_customers / cohort_size AS retention, net_revenue,
    sum(net_revenue) OVER (PARTITION BY cohort_month ORDER BY months_since)::DECIMAL(32, 2)
        AS cumulative_net_revenue
FROM cells
