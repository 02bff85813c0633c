WITH earlier_orders AS (
    SELECT * FROM raw_orders WHERE loaded_at < '2026-01-01'
), earlier_items AS (
    SELECT * FROM raw_order_items WHERE loaded_at < '2026-01-01'
), earlier AS (
    WITH raw_orders AS (FROM earlier_orders), raw_order_items AS (FROM earlier_items)
    SELECT * FROM {valid_lines}
)
SELECT
    sales_month,
    sum(if(is_now, 0, net_revenue))::DECIMAL(32, 2) AS revenue_then,
    sum(if(is_now, net_revenue, 0))::DECIMAL(32, 2) AS revenue_now,
    (revenue_now - revenue_then)::DECIMAL(32, 2) AS restatement,
    count(DISTINCT order_id) FILTER (NOT is_now) AS orders_then,
    count(DISTINCT order_id) FILTER (is_now) AS orders_now
FROM (SELECT false AS is_now, * FROM earlier UNION ALL SELECT true, * FROM valid_lines)
GROUP BY sales_month
