WITH versions AS (
    SELECT
        'orders' AS feed, key_value, loaded_at,
        [customer_id, first_name, last_name, email, city, country, signup_date, segment,
            order_date, status, discount_pct] AS fields
    FROM order_versions
    UNION ALL
    SELECT
        'order_items', key_value, loaded_at,
        [order_id, product_id, product_name, category, quantity, unit_price]
    FROM line_versions
), newest AS (
    SELECT feed, key_value, loaded_at, list(DISTINCT fields) AS seen
    FROM versions
    WHERE key_value <> ''
    GROUP BY feed, key_value, loaded_at
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY feed, key_value)
)
SELECT
    feed, key_value, loaded_at,
    len(seen) AS variants,
    array_to_string(list_filter(
        split(header, ',')[2:],
        lambda name, i: list_bool_or([version[i] IS DISTINCT FROM seen[1][i] FOR version IN seen])
    ), ',') AS differing_columns
FROM newest JOIN feed_headers USING (feed)
WHERE len(seen) > 1
