SELECT
    feed, key_value, if(key_value = '', 'missing', 'repeated') AS violation, count(*) AS row_count
FROM staged_keys
GROUP BY feed, key_value
HAVING key_value = '' OR count(*) > 1
