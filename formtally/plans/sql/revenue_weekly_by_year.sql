-- Strict weekly revenue per product with the year as a key.
SELECT CAST(year(Sales_Date) AS INTEGER) AS year,
    CAST((dayofyear(Sales_Date) - 1) // 7 + 1 AS INTEGER) AS week, Product_Sold,
    CAST(CASE WHEN count(Sales_Total_Revenue) = count(*) THEN sum(Sales_Total_Revenue) END AS DECIMAL(28,2)) AS revenue
FROM submissions WHERE Section = 'General_Sales'
GROUP BY 1, 2, 3
