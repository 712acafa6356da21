-- Revenue per product, its share of all revenue and its rank.
WITH p AS (
    SELECT Product_Sold, CAST(coalesce(sum(Sales_Total_Revenue), 0) AS DECIMAL(28,2)) AS revenue
    FROM submissions WHERE Section = 'General_Sales' GROUP BY 1
)
SELECT Product_Sold, revenue,
    CASE WHEN sum(revenue) OVER () <> 0 THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS share,
    CAST(row_number() OVER (ORDER BY revenue DESC, Product_Sold ASC NULLS LAST) AS INTEGER) AS position
FROM p
