SELECT
    (SELECT count(*) FROM raw_orders) AS total_stg_orders,
    (SELECT count(*) FROM clean_orders) AS total_clean_orders,
    (SELECT count(*) FROM raw_order_items) AS total_stg_items,
    (SELECT count(*) FROM clean_order_items) AS total_clean_items,
    (SELECT count(*) FROM clean_orders WHERE ends_with(email, '@sindatos.com')) AS imputed_emails
