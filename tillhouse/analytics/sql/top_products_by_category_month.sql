WITH ranked AS (
    SELECT
        category, date_trunc('month', order_date) AS first_day, product_id,
        sum(quantity)::BIGINT AS units_sold,
        sum(net_revenue)::DECIMAL(32, 2) AS net_revenue,
        dense_rank() OVER (PARTITION BY category, first_day ORDER BY units_sold DESC)::INT AS place
    FROM sales_analysis
    WHERE is_valid_sale = 1
    GROUP BY category, first_day, product_id
)
SELECT
    this.category, strftime(this.first_day, '%Y-%m') AS sales_month, this.product_id,
    this.place AS sales_rank, previous.place AS previous_rank, this.units_sold, this.net_revenue
FROM ranked AS this
LEFT JOIN ranked AS previous
    ON previous.product_id = this.product_id
    AND previous.first_day + INTERVAL 1 MONTH = this.first_day
WHERE this.place <= 5
