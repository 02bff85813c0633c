WITH accounts AS (
    SELECT customer_id, country, city, lower(first_name || ' ' || last_name) AS name
    FROM dim_customers
    WHERE customer_id <> '' AND first_name <> '' AND last_name <> '' AND country <> '' AND city <> ''
), alphabet AS (
    SELECT string_agg(DISTINCT letter, '') AS letters, country, city
    FROM (SELECT country, city, unnest(split(name, '')) AS letter FROM accounts)
    GROUP BY country, city
), spelled AS (
    -- levenshtein counts bytes, so each city's letters are first mapped to one byte each.
    SELECT *, translate(
        name, letters, array_to_string([chr(i::INT) FOR i IN range(1, length(letters) + 1)], '')
    ) AS code
    FROM accounts JOIN alphabet USING (country, city)
)
SELECT
    a.customer_id AS customer_a, b.customer_id AS customer_b, country, city,
    levenshtein(a.code, b.code)::INT AS name_distance
FROM spelled AS a JOIN spelled AS b USING (country, city)
WHERE a.customer_id < b.customer_id AND name_distance <= 2
