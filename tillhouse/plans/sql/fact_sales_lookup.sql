WITH lines AS (
    SELECT order_item_id, order_id, customer_id, product_id, order_date, net_revenue FROM fact_sales
), latest AS (
    SELECT * FROM lines ORDER BY order_date DESC, order_item_id DESC LIMIT 1
)
SELECT 'date' AS lookup, * FROM lines WHERE order_date BETWEEN '2025-11-15' AND '2025-12-15'
UNION ALL SELECT 'customer', * FROM lines SEMI JOIN latest USING (customer_id)
UNION ALL SELECT 'product', * FROM lines SEMI JOIN latest USING (product_id)
UNION ALL SELECT 'order', * FROM lines SEMI JOIN latest USING (order_id)
