-- The fields of every line that is neither a file's first nor blank.
SELECT feed, header, file_id, loaded_at, [
    if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
    FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
] AS fields
FROM (
    SELECT * EXCLUDE csv_text, unnest(regexp_split_to_array(csv_text, '\r?\n')[2:]) AS line
    FROM delivered_files
)
WHERE NOT regexp_full_match(line, '[[:space:]]*')
