-- Stacked-bar segment bounds of the daily strict sums of Sales_Total_Revenue by Product_Sold.
WITH daily AS (
    SELECT Sales_Date, Product_Sold,
        CASE WHEN count(Sales_Total_Revenue) = count(*) THEN sum(Sales_Total_Revenue) END AS v
    FROM submissions WHERE Section = 'General_Sales'
    GROUP BY 1, 2
)
SELECT Sales_Date, Product_Sold,
    CAST(sum(v) OVER w - v AS DECIMAL(28,2)) AS lower,
    CAST(sum(v) OVER w AS DECIMAL(28,2)) AS upper
FROM daily
WHERE v IS NOT NULL
WINDOW w AS (PARTITION BY Sales_Date ORDER BY Product_Sold ASC NULLS LAST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
