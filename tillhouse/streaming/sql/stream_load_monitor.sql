SELECT
    feed, loaded_at::DATE AS load_date,
    count(DISTINCT loaded_at) AS loads,
    count(*) AS staged_rows,
    count(*) FILTER (key_value = '') AS missing_key_rows,
    count(DISTINCT nullif(key_value, '')) AS distinct_keys,
    staged_rows - missing_key_rows - distinct_keys AS repeated_rows
FROM staged_keys
GROUP BY feed, load_date
