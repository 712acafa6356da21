-- Receipt numbers used by more than one sales record.
SELECT Receipt_number, CAST(count(DISTINCT submission_id) AS BIGINT) AS records,
    min(Sales_Date) AS first_sale, max(Sales_Date) AS last_sale
FROM submissions
WHERE Section = 'General_Sales' AND Receipt_number IS NOT NULL
GROUP BY Receipt_number
HAVING count(DISTINCT submission_id) > 1
