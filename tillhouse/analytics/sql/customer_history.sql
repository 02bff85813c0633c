WITH days AS (
    SELECT DISTINCT ON (customer_id, order_date) *, [segment, country, city] AS tracked
    FROM clean_orders
    WHERE customer_id <> ''
    ORDER BY order_id DESC
), changes AS (
    SELECT * FROM days
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY order_date)
)
SELECT
    customer_id, row_number() OVER in_order::INT AS version_no, segment, country, city,
    order_date AS valid_from, lead(order_date) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY customer_id ORDER BY order_date)
