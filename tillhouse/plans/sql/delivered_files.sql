SELECT *
FROM (
    SELECT 'orders' AS feed, * FROM order_files
    UNION ALL
    SELECT 'order_items', * FROM order_item_files
)
JOIN feed_headers USING (feed)
