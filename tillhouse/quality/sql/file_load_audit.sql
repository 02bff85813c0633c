WITH counts AS (
    SELECT
        feed, file_id,
        count(*) AS data_rows,
        count(*) FILTER (len(fields) < len(split(header, ','))) AS short_rows,
        count(*) FILTER (len(fields) > len(split(header, ','))) AS long_rows
    FROM file_rows
    GROUP BY feed, file_id
)
SELECT
    feed, file_id,
    regexp_matches(csv_text, '^\x{FEFF}?' || header || '(\r?\n|$)') AS header_ok,
    coalesce(data_rows, 0) AS data_rows,
    coalesce(short_rows, 0) AS short_rows,
    coalesce(long_rows, 0) AS long_rows,
    nullif(min(file_id) OVER (PARTITION BY feed, csv_text), file_id) AS repeat_of
FROM delivered_files LEFT JOIN counts USING (feed, file_id)
