-- The header line of each feed's files.
SELECT
    'orders' AS feed,
    'order_id,customer_id,first_name,last_name,email,city,country,signup_date,segment,order_date,status,discount_pct' AS header
UNION ALL
SELECT 'order_items', 'order_item_id,order_id,product_id,product_name,category,quantity,unit_price'
