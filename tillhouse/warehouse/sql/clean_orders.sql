-- The quoted words are the stand-ins for a blank email, segment and status.
WITH kept AS (
    SELECT
        key_value, ordered_on, signed_up_on, discount,
        coalesce(trim(customer_id, ' '), '') AS customer_id,
        trim(COLUMNS('^(first_name|last_name|email|city|country|segment|status)$'), ' ')
    FROM order_versions
    WHERE key_value <> '' AND place = 1 AND ordered_on IS NOT NULL
)
SELECT
    key_value AS order_id,
    customer_id,
    upper(first_name[:1]) || lower(first_name[2:]) AS first_name,
    upper(last_name[:1]) || lower(last_name[2:]) AS last_name,
    if(email <> '', lower(email), 'cliente_' || customer_id || '@sindatos.com') AS email,
    upper(city[:1]) || lower(city[2:]) AS city,
    upper(country) AS country,
    signed_up_on AS signup_date,
    if(segment <> '', segment, 'sin segmento') AS segment,
    ordered_on AS order_date,
    if(status <> '', lower(status), 'desconocido') AS status,
    coalesce(discount, 0)::DECIMAL(5, 2) AS discount_pct
FROM kept
