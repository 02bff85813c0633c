WITH per_load AS (
    SELECT DISTINCT ON (key_value, loaded_at)
        key_value, loaded_at,
        if(trim(status, ' ') <> '', lower(trim(status, ' ')), 'desconocido') AS status
    FROM order_versions
    WHERE key_value <> ''
    ORDER BY key_value, loaded_at, place
), runs AS (
    SELECT * FROM per_load
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY key_value ORDER BY loaded_at)
), moves AS (
    SELECT
        key_value,
        lag(status) OVER in_order AS from_status,
        status AS to_status,
        (epoch_us(loaded_at) - epoch_us(lag(loaded_at) OVER in_order)) / 3600e6 AS hours
    FROM runs
    WINDOW in_order AS (PARTITION BY key_value ORDER BY loaded_at)
)
SELECT
    from_status, to_status,
    count(*) AS transitions, count(DISTINCT key_value) AS total_orders, avg(hours) AS mean_hours
FROM moves
WHERE from_status IS NOT NULL
GROUP BY from_status, to_status
