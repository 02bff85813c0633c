WITH cells AS (
    SELECT 'orders' AS feed, column_name, value
    FROM raw_orders UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE loaded_at)))
    UNION ALL
    SELECT 'order_items', column_name, value
    FROM raw_order_items
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE loaded_at)))
)
SELECT
    feed, column_name,
    count(cells.feed) AS total_rows,
    total_rows - count(value) AS null_rows,
    count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
    count(DISTINCT value) AS distinct_values,
    max(length(value))::INT AS max_length,
    count(*) FILTER (length(value) > CASE
        WHEN column_name IN ('email', 'product_name') THEN 150
        WHEN column_name IN ('first_name', 'last_name', 'city', 'country', 'category') THEN 100
        WHEN column_name = 'segment' THEN 50
        WHEN column_name = 'status' THEN 30
        ELSE 20
    END) AS overlong_rows,
    if(column_name IN ('order_id', 'order_date', 'order_item_id'), null_rows + blank_rows, 0)
        AS required_violations
FROM (SELECT feed, unnest(split(header, ',')) AS column_name FROM feed_headers)
LEFT JOIN cells USING (feed, column_name)
GROUP BY feed, column_name
