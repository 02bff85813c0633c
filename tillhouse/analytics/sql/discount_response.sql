WITH fits AS (
    SELECT
        category,
        count(*) AS line_count,
        count(DISTINCT discount_pct) > 1 AS discount_varies,
        count(DISTINCT quantity) > 1 AS quantity_varies,
        regr_intercept(quantity, discount_pct) AS a,
        regr_slope(quantity, discount_pct) AS b,
        regr_r2(quantity, discount_pct) AS r2
    FROM sales_analysis
    WHERE is_valid_sale = 1 AND discount_pct BETWEEN 0 AND 100
    GROUP BY category
)
SELECT
    category, line_count,
    if(discount_varies, a, NULL) AS intercept,
    if(discount_varies, b, NULL) AS slope,
    if(discount_varies AND quantity_varies, r2, NULL) AS r_squared
FROM fits
