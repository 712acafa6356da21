-- Strict sum of Sales_Total_Revenue per Sales_Date and Product_Sold.
SELECT Sales_Date, Product_Sold,
    CAST(CASE WHEN count(Sales_Total_Revenue) = count(*) THEN sum(Sales_Total_Revenue) END AS DECIMAL(28,2)) AS sales_Total_Revenue
FROM submissions WHERE Section = 'General_Sales'
GROUP BY 1, 2
