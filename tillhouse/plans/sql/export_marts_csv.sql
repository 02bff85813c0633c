SELECT * FROM sales_analysis
