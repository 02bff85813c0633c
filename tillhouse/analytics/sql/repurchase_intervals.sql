WITH waits AS (
    SELECT
        customer_id,
        (order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date))::INT AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM clean_orders WHERE customer_id <> '')
)
SELECT
    segment,
    count(DISTINCT customer_id) AS repeat_customers,
    count(*) AS gaps,
    avg(gap) AS mean_days,
    list(gap ORDER BY gap)[(count(*) * 50 + 99) // 100] AS median_days,
    list(gap ORDER BY gap)[(count(*) * 90 + 99) // 100] AS p90_days
FROM waits JOIN dim_customers USING (customer_id)
WHERE gap IS NOT NULL
GROUP BY segment
