-- Daily revenue with its cumulative sum within the year.
WITH d AS (
    SELECT Sales_Date, CAST(year(Sales_Date) AS INTEGER) AS year,
        CAST(coalesce(sum(Sales_Total_Revenue), 0) AS DECIMAL(28,2)) AS revenue
    FROM submissions WHERE Section = 'General_Sales' AND Sales_Date IS NOT NULL GROUP BY 1, 2
)
SELECT Sales_Date, year, revenue,
    CAST(sum(revenue) OVER (PARTITION BY year ORDER BY Sales_Date) AS DECIMAL(28,2)) AS year_to_date
FROM d
