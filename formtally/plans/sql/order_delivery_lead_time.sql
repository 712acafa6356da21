-- Days from pre-order to promised delivery per product ordered.
WITH latest AS (
    SELECT DISTINCT ON (submission_id) *
    FROM submissions
    ORDER BY submission_id, submitted_at DESC
),
o AS (SELECT Product_Ordered, date_diff('day', Order_Date, Order_Delivery_Date) AS lead FROM latest
      WHERE Section = 'Pre-Orders' AND Order_Date IS NOT NULL AND Order_Delivery_Date IS NOT NULL)
SELECT Product_Ordered, CAST(count(*) AS BIGINT) AS orders, avg(lead) AS mean_lead,
    CAST(min(lead) AS INTEGER) AS min_lead, CAST(max(lead) AS INTEGER) AS max_lead,
    CAST(count(*) FILTER (WHERE lead < 0) AS BIGINT) AS negative_leads
FROM o GROUP BY 1
