SELECT category, COLUMNS('month_')::DECIMAL(32, 2)
FROM (SELECT category, printf('month_%02d', month) AS cell, net_revenue FROM sales_analysis)
PIVOT (sum(net_revenue) FOR cell IN (
    'month_01', 'month_02', 'month_03', 'month_04', 'month_05', 'month_06',
    'month_07', 'month_08', 'month_09', 'month_10', 'month_11', 'month_12'
))
