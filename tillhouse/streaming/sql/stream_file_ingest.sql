SELECT
    feed, loaded_at,
    count(*) AS staged_rows, count(DISTINCT nullif(trim(fields[1], ' '), '')) AS distinct_keys
FROM file_rows
GROUP BY feed, loaded_at
