WITH lags AS (
    SELECT
        strftime(clean_orders.order_date, '%Y-%m') AS order_month,
        (min(loaded_at)::DATE - clean_orders.order_date)::INT AS days
    FROM clean_orders JOIN order_versions ON key_value = clean_orders.order_id
    GROUP BY key_value, clean_orders.order_date
)
SELECT
    order_month,
    count(*) AS total_orders,
    count(*) FILTER (days > 1) AS late_orders,
    list(days ORDER BY days)[(count(*) * 50 + 99) // 100] AS median_lag_days,
    list(days ORDER BY days)[(count(*) * 99 + 99) // 100] AS p99_lag_days,
    max(days) AS max_lag_days
FROM lags
GROUP BY order_month
