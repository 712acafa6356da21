-- Each current pre-order with the customer's first fingerling purchase within 30 days.
WITH latest AS (
    SELECT DISTINCT ON (submission_id) *
    FROM submissions
    ORDER BY submission_id, submitted_at DESC
),
o AS (SELECT submission_id, Order_Date, lower(trim(Customer_Name)) AS customer FROM latest
      WHERE Section = 'Pre-Orders' AND Order_Date IS NOT NULL AND Customer_Name IS NOT NULL),
p AS (SELECT lower(trim(Farmer_Name)) AS customer, Fingerling_Sale_Date AS day FROM latest
      WHERE Section = 'Fingerlings_Sales' AND Fingerling_Sale_Date IS NOT NULL AND Farmer_Name IS NOT NULL)
SELECT o.submission_id, o.Order_Date, o.customer, min(p.day) AS first_purchase,
    min(p.day) IS NOT NULL AS converted
FROM o LEFT JOIN p ON p.customer = o.customer AND p.day BETWEEN o.Order_Date AND o.Order_Date + INTERVAL 30 DAY
GROUP BY 1, 2, 3
