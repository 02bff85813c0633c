WITH labelled AS (
    SELECT
        order_id, net_revenue,
        unnest(['segment', 'category', 'country', 'city']) AS attribute,
        unnest([segment, category, coalesce(country, ''), coalesce(city, '')]) AS spelling
    FROM sales_analysis
)
SELECT
    attribute,
    first(spelling ORDER BY line_count DESC, spelling) AS label,
    count(DISTINCT spelling) AS spellings,
    sum(net_revenue)::DECIMAL(32, 2) AS net_revenue,
    count(DISTINCT order_id) AS total_orders
FROM (SELECT *, count(*) OVER (PARTITION BY attribute, spelling) AS line_count FROM labelled)
GROUP BY attribute, lower(strip_accents(spelling))
