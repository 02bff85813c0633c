WITH ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS revenue_position,
        sum(net_revenue) OVER best_first AS running,
        sum(net_revenue) OVER () AS total
    FROM (
        SELECT product_id, sum(net_revenue)::DECIMAL(32, 2) AS net_revenue
        FROM valid_lines
        GROUP BY product_id
    )
    WHERE net_revenue > 0
    WINDOW best_first AS (ORDER BY net_revenue DESC, product_id)
)
SELECT product_id, net_revenue, revenue_position, running::DOUBLE / total AS cumulative_share, CASE
    WHEN running - net_revenue < 0.80 * total THEN 'A'
    WHEN running - net_revenue < 0.95 * total THEN 'B'
    ELSE 'C'
END AS abc_class
FROM ranked
