SELECT order_id, problem, value
FROM (
    SELECT
        order_id,
        if(discount_pct NOT BETWEEN 0 AND 100, discount_pct::VARCHAR, NULL) AS discount_out_of_range,
        if(signup_date > order_date, signup_date::VARCHAR, NULL) AS signup_after_order,
        if(regexp_full_match(email, '[^@[:space:]]+@[^@[:space:]]+\.[^@[:space:]]+'), NULL, email)
            AS malformed_email
    FROM clean_orders
)
UNPIVOT (value FOR problem IN (discount_out_of_range, signup_after_order, malformed_email))
