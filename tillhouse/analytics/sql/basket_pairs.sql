WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM basket_members
)
SELECT
    a.product_id AS product_a, b.product_id AS product_b,
    count(*) AS pair_orders, a.orders AS orders_a, b.orders AS orders_b,
    pair_orders / orders_a AS confidence_a_to_b,
    pair_orders / orders_b AS confidence_b_to_a,
    pair_orders * (SELECT count(DISTINCT order_id) FROM members) / (orders_a * orders_b) AS lift
FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b
HAVING count(*) >= 3
