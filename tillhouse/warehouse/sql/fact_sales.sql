SELECT
    order_item_id, order_id, customer_id, product_id, order_date,
    strftime(order_date, '%Y%m%d')::BIGINT AS date_id,
    quantity, unit_price, discount_pct,
    (quantity * unit_price::DECIMAL(22, 2))::DECIMAL(22, 2) AS gross_revenue,
    round(gross_revenue * discount_pct * 0.01, 2)::DECIMAL(22, 2) AS discount_amount,
    round(gross_revenue * (100 - discount_pct) * 0.01, 2)::DECIMAL(22, 2) AS net_revenue,
    status
FROM clean_order_items JOIN clean_orders USING (order_id)
