SELECT segment, sum(net_revenue)::DECIMAL(32, 2) AS net_revenue FROM sales_analysis GROUP BY segment
