-- Revenue of every calendar day of the sales period with its trailing seven-day mean.
WITH d AS (
    SELECT Sales_Date AS day, sum(coalesce(Sales_Total_Revenue, 0)) AS revenue
    FROM submissions WHERE Section = 'General_Sales' AND Sales_Date IS NOT NULL GROUP BY 1
),
cal AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d
),
f AS (SELECT cal.day, coalesce(d.revenue, 0) AS revenue FROM cal LEFT JOIN d USING (day))
SELECT day, CAST(revenue AS DECIMAL(28,2)) AS revenue,
    avg(CAST(revenue AS DOUBLE)) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM f
