WITH cells AS (
    SELECT
        loaded_at,
        unnest(['email', 'segment', 'status', 'signup_date', 'discount_pct']) AS column_name,
        unnest([email, segment, status, signup_date, discount_pct]) AS value,
        unnest([false, false, false, signed_up_on IS NULL, discount IS NULL]) AS refused
    FROM order_versions
    WHERE place = 1 AND key_value IN (SELECT order_id FROM clean_orders)
    UNION ALL
    SELECT
        loaded_at,
        unnest(['category', 'unit_price']),
        unnest([category, unit_price]),
        unnest([false, price IS NULL])
    FROM line_versions
    WHERE place = 1 AND key_value IN (SELECT order_item_id FROM clean_order_items)
), classed AS (
    SELECT *, regexp_full_match(
        coalesce(value, ''),
        if(column_name IN ('discount_pct', 'unit_price'), '[[:space:]]*', ' *')
    ) AS blank
    FROM cells
)
SELECT
    column_name,
    strftime(loaded_at, '%Y-%m') AS load_month,
    count(*) AS kept_rows,
    count(*) FILTER (blank) AS blank_rows,
    count(*) FILTER (refused AND NOT blank) AS unreadable_rows
FROM classed
GROUP BY ALL
