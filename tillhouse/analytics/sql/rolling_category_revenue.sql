WITH daily AS (
    SELECT category, order_date AS full_date, sum(net_revenue) AS sold
    FROM sales_analysis
    WHERE is_valid_sale = 1
    GROUP BY ALL
), grid AS (
    SELECT category, unnest((SELECT list(full_date) FROM dim_date)) AS full_date
    FROM (SELECT DISTINCT category FROM daily)
), filled AS (
    SELECT category, full_date, coalesce(sold, 0)::DECIMAL(32, 2) AS net_revenue
    FROM grid LEFT JOIN daily USING (category, full_date)
)
SELECT
    *, lag(revenue_28d, 364) OVER (PARTITION BY category ORDER BY full_date) AS revenue_28d_year_ago
FROM (
    SELECT
        *,
        sum(net_revenue) OVER (in_order RANGE INTERVAL 6 DAYS PRECEDING)::DECIMAL(32, 2)
            AS revenue_7d,
        sum(net_revenue) OVER (in_order RANGE INTERVAL 27 DAYS PRECEDING)::DECIMAL(32, 2)
            AS revenue_28d,
        sum(net_revenue) OVER in_year::DECIMAL(32, 2) AS revenue_ytd
    FROM filled
    WINDOW
        in_order AS (PARTITION BY category ORDER BY full_date),
        in_year AS (PARTITION BY category, year(full_date) ORDER BY full_date)
)
