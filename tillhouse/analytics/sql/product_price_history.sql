WITH priced AS (
    SELECT * FROM fact_sales WHERE product_id <> '' AND unit_price > 0
), days AS (
    SELECT DISTINCT ON (product_id, order_date) product_id, order_date, unit_price
    FROM priced
    GROUP BY product_id, order_date, unit_price
    ORDER BY count(*) DESC, unit_price
), changes AS (
    SELECT * FROM days
    QUALIFY unit_price IS DISTINCT FROM
        lag(unit_price) OVER (PARTITION BY product_id ORDER BY order_date)
), periods AS (
    SELECT
        product_id, order_date AS valid_from, lead(order_date) OVER in_order AS valid_to,
        unit_price, lag(unit_price) OVER in_order AS previous_price
    FROM changes
    WINDOW in_order AS (PARTITION BY product_id ORDER BY order_date)
)
SELECT periods.*, sum(quantity)::BIGINT AS units_sold
FROM periods JOIN priced USING (product_id)
WHERE order_date >= valid_from AND (valid_to IS NULL OR order_date < valid_to)
GROUP BY ALL
