SELECT coalesce(COLUMNS(* EXCLUDE loaded_at), ''), loaded_at
FROM (
    SELECT
        fields[1] AS order_id, fields[2] AS customer_id, fields[3] AS first_name,
        fields[4] AS last_name, fields[5] AS email, fields[6] AS city, fields[7] AS country,
        fields[8] AS signup_date, fields[9] AS segment, fields[10] AS order_date,
        fields[11] AS status, fields[12] AS discount_pct, loaded_at
    FROM file_rows
    WHERE feed = 'orders'
)
