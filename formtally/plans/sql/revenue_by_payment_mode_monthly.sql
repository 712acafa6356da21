-- Monthly sales, revenue and refunds per payment mode.
SELECT CAST(date_trunc('month', Sales_Date) AS DATE) AS month, Payment_Mode,
    CAST(count(*) AS BIGINT) AS sales,
    CAST(coalesce(sum(Sales_Total_Revenue), 0) AS DECIMAL(28,2)) AS revenue,
    CAST(count(*) FILTER (WHERE Sales_Total_Revenue < 0) AS BIGINT) AS refunds
FROM submissions WHERE Section = 'General_Sales' AND Sales_Date IS NOT NULL
GROUP BY 1, 2
