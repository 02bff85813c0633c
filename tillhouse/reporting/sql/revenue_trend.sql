SELECT
    grain,
    date_trunc(grain, order_date)::DATE AS period_start,
    sum(net_revenue)::DECIMAL(32, 2) AS net_revenue
FROM (SELECT *, unnest(['year', 'quarter', 'month', 'day']) AS grain FROM sales_analysis)
GROUP BY ALL
