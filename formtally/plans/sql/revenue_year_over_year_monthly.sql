-- Monthly revenue next to the same month of the previous year.
WITH m AS (
    SELECT CAST(year(Sales_Date) AS INTEGER) AS year, CAST(month(Sales_Date) AS INTEGER) AS month,
        CAST(coalesce(sum(Sales_Total_Revenue), 0) AS DECIMAL(28,2)) AS revenue
    FROM submissions WHERE Section = 'General_Sales' AND Sales_Date IS NOT NULL
    GROUP BY 1, 2
)
SELECT a.year, a.month, a.revenue, b.revenue AS last_year,
    CASE WHEN b.revenue IS NOT NULL AND b.revenue <> 0
         THEN CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1 END AS growth
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month
