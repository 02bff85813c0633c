WITH days AS (
    SELECT full_date, coalesce(sum(net_revenue), 0)::DECIMAL(32, 2) AS net_revenue
    FROM dim_date LEFT JOIN valid_lines USING (date_id)
    GROUP BY full_date
), compared AS (
    SELECT
        today.*,
        if(count(*) = 8, avg(earlier.net_revenue::DOUBLE), NULL) AS expected_revenue,
        if(count(*) = 8, stddev_samp(earlier.net_revenue), NULL) AS spread
    FROM days AS today
    LEFT JOIN days AS earlier ON today.full_date - earlier.full_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL
)
SELECT *, CASE
    WHEN coalesce(spread, 0) = 0 THEN 'unknown'
    WHEN net_revenue > expected_revenue + 3 * spread THEN 'spike'
    WHEN net_revenue < expected_revenue - 3 * spread THEN 'drop'
    ELSE 'normal'
END AS verdict
FROM compared
