WITH sold AS (
    SELECT
        sales_month, product_id, sum(quantity) AS units, sum(net_revenue) AS revenue,
        dense_rank() OVER (ORDER BY sales_month) AS month_no
    FROM valid_lines
    GROUP BY sales_month, product_id
), effects AS (
    SELECT
        coalesce(this.month_no, base.month_no + 1) AS month_no,
        coalesce(sum(this.revenue), 0) - coalesce(sum(base.revenue), 0) AS revenue_change,
        coalesce(sum(round((
            (this.units - base.units) * (base.revenue * 1000)::HUGEINT // base.units
        )::DECIMAL(34, 0) * 0.001, 2)), 0) AS volume_effect,
        coalesce(sum(this.revenue - base.revenue), 0) - volume_effect AS price_effect,
        coalesce(sum(this.revenue) FILTER (base.units IS NULL), 0) AS gained_revenue,
        coalesce(sum(base.revenue) FILTER (this.units IS NULL), 0) AS lost_revenue
    FROM sold AS this
    FULL JOIN sold AS base ON this.product_id = base.product_id AND this.month_no = base.month_no + 1
    GROUP BY 1
)
SELECT sales_month, COLUMNS(effects.* EXCLUDE month_no)::DECIMAL(32, 2)
FROM effects JOIN (SELECT DISTINCT month_no, sales_month FROM sold) USING (month_no)
WHERE month_no > 1
