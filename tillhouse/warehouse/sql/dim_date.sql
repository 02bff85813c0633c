WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS d
    FROM clean_orders
)
SELECT
    strftime(d, '%Y%m%d')::BIGINT AS date_id, d AS full_date,
    year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month,
    strftime(d, '%B') AS month_name, day(d)::INT AS day, strftime(d, '%A') AS day_of_week_name
FROM days
