SELECT
    *,
    strftime(order_date, '%Y-%m') AS sales_month,
    -- The statuses that void a sale.
    status NOT IN ('cancelled', 'returned', 'cancelado', 'devuelto') AS is_valid
FROM fact_sales
