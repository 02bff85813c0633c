SELECT
    count(DISTINCT order_id) AS total_orders,
    if(total_orders > 0, count(DISTINCT order_id) FILTER (NOT is_valid), NULL)
        AS cancelled_or_returned_orders,
    round(cancelled_or_returned_orders * 100000 // total_orders * 0.001, 2)::DECIMAL(5, 2)
        AS cancellation_rate_pct
FROM flagged_lines
