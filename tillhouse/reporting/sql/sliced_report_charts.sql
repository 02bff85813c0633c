SELECT
    selection_id,
    chart,
    CASE chart WHEN 'segment' THEN segment WHEN 'matrix' THEN category END AS label,
    date_trunc(replace(nullif(chart, 'segment'), 'matrix', 'month'), order_date)::DATE
        AS period_start,
    sum(net_revenue)::DECIMAL(32, 2) AS net_revenue
FROM (
    SELECT *, unnest(['year', 'quarter', 'month', 'day', 'segment', 'matrix']) AS chart
    FROM report_selections
    JOIN sales_analysis
        ON (coalesce(len(segments), 0) = 0 OR list_contains(segments, segment))
        AND (coalesce(len(countries), 0) = 0 OR list_contains(countries, country))
        AND (coalesce(len(categories), 0) = 0 OR list_contains(categories, category))
        AND (coalesce(len(order_years), 0) = 0 OR list_contains(order_years, year))
        AND (coalesce(len(statuses), 0) = 0 OR list_contains(statuses, status))
)
GROUP BY ALL
