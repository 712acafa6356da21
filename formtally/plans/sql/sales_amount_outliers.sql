-- Current sales records that are refunds or above ten times the product's lower median.
WITH latest AS (
    SELECT DISTINCT ON (submission_id) *
    FROM submissions
    ORDER BY submission_id, submitted_at DESC
),
s AS (SELECT submission_id, Sales_Date, Product_Sold, Sales_Total_Revenue FROM latest WHERE Section = 'General_Sales'),
r AS (
    SELECT Product_Sold, Sales_Total_Revenue AS v,
        row_number() OVER (PARTITION BY Product_Sold ORDER BY Sales_Total_Revenue) AS rn,
        count(*) OVER (PARTITION BY Product_Sold) AS n
    FROM s WHERE Sales_Total_Revenue IS NOT NULL
),
med AS (SELECT Product_Sold, min(v) AS product_median FROM r WHERE rn = (n + 1) // 2 GROUP BY 1)
SELECT s.submission_id, s.Sales_Date, s.Product_Sold, s.Sales_Total_Revenue,
    CAST(m.product_median AS DECIMAL(18,2)) AS product_median,
    CASE WHEN s.Sales_Total_Revenue < 0 THEN 'negative' ELSE 'over_10x_median' END AS reason
FROM s LEFT JOIN med m ON s.Product_Sold IS NOT DISTINCT FROM m.Product_Sold
WHERE s.Sales_Total_Revenue < 0
   OR (m.product_median > 0 AND s.Sales_Total_Revenue > m.product_median * 10)
