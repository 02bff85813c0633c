SELECT
    order_item_id, order_id, order_date, year, quarter, month, month_name, day_of_week_name,
    customer_id, first_name, last_name, email, city, country, segment,
    product_id, product_name, category, quantity, flagged_lines.unit_price, discount_pct,
    gross_revenue, discount_amount, net_revenue, status, is_valid::INT AS is_valid_sale
FROM flagged_lines
JOIN dim_date USING (date_id)
JOIN dim_customers USING (customer_id)
JOIN dim_products USING (product_id)
