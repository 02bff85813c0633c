-- Every raw order row with its place among the versions of its key, and its readable values.
SELECT
    *,
    coalesce(trim(order_id, ' '), '') AS key_value,
    row_number() OVER (
        PARTITION BY trim(order_id, ' ')
        ORDER BY loaded_at DESC, customer_id DESC NULLS LAST, first_name DESC NULLS LAST,
            last_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST,
            country DESC NULLS LAST, signup_date DESC NULLS LAST, segment DESC NULLS LAST,
            order_date DESC NULLS LAST, status DESC NULLS LAST, discount_pct DESC NULLS LAST,
            order_id DESC
    ) AS place,
    CASE WHEN regexp_full_match(order_date, ' *[1-9]\d\d\d-\d\d?-\d\d? *')
        THEN try_cast(order_date AS DATE) END AS ordered_on,
    CASE WHEN regexp_full_match(signup_date, ' *[1-9]\d\d\d-\d\d?-\d\d? *')
        THEN try_cast(signup_date AS DATE) END AS signed_up_on,
    try_cast(round(try_cast(regexp_extract(
        translate(regexp_replace(discount_pct, '^[[:space:]]+|[[:space:]]+$', '', 'g'), ',%', '.'),
        '^-?\d+(\.\d+)?$'
    ) AS DECIMAL(38, 20)), 2) AS DECIMAL(5, 2)) AS discount
FROM raw_orders
