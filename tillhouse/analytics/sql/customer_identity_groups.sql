WITH RECURSIVE known AS (
    SELECT customer_id, email FROM clean_orders WHERE customer_id <> ''
), uses AS (
    SELECT DISTINCT customer_id, email
    FROM known
    WHERE email NOT LIKE '%@sindatos.com'
    QUALIFY count(DISTINCT customer_id) OVER (PARTITION BY email) <= 20
), reached (customer_id, other) AS (
    SELECT customer_id, customer_id FROM known
    UNION
    SELECT reached.customer_id, far.customer_id
    FROM reached
    JOIN uses AS near ON near.customer_id = reached.other
    JOIN uses AS far ON far.email = near.email
)
SELECT
    customer_id, group_id,
    count(*) OVER same_group AS group_size,
    sum(orders) OVER same_group::BIGINT AS group_orders
FROM (SELECT customer_id, min(other) AS group_id FROM reached GROUP BY customer_id)
JOIN (SELECT customer_id, count(*) AS orders FROM known GROUP BY customer_id) USING (customer_id)
WINDOW same_group AS (PARTITION BY group_id)
