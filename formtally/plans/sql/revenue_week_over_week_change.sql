-- Weekly revenue per product next to the previous week of the same year.
WITH w AS (
    SELECT CAST(year(Sales_Date) AS INTEGER) AS year,
        CAST((dayofyear(Sales_Date) - 1) // 7 + 1 AS INTEGER) AS week, Product_Sold,
        CAST(coalesce(sum(Sales_Total_Revenue), 0) AS DECIMAL(28,2)) AS revenue
    FROM submissions WHERE Section = 'General_Sales' AND Sales_Date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT a.year, a.week, a.Product_Sold, a.revenue, b.revenue AS previous,
    CAST(a.revenue - b.revenue AS DECIMAL(29,2)) AS change
FROM w a LEFT JOIN w b
    ON a.year = b.year AND b.week = a.week - 1 AND a.Product_Sold IS NOT DISTINCT FROM b.Product_Sold
