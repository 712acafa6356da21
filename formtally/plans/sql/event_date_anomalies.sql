-- Versions dated after their UTC submission day or before 2022-01-01.
WITH dated AS (
    SELECT DISTINCT submission_id, submitted_at, Section AS section,
        CASE Section WHEN 'Visitors' THEN Date_of_Visit WHEN 'Fingerlings_Sales' THEN Fingerling_Sale_Date
        WHEN 'General_Sales' THEN Sales_Date WHEN 'Food_Fish_Harvest' THEN Harvest_Date
        WHEN 'Pre-Orders' THEN Order_Date WHEN 'Official_Calls_and_Emails' THEN Call_Date
        WHEN 'Pond_Pairing' THEN Pairing_Date END AS event_date,
        CAST(timezone('UTC', submitted_at) AS DATE) AS submitted_day
    FROM submissions
    WHERE Section IN ('Visitors', 'Fingerlings_Sales', 'General_Sales', 'Food_Fish_Harvest', 'Pre-Orders', 'Official_Calls_and_Emails', 'Pond_Pairing')
)
SELECT submission_id, submitted_at, section, event_date,
    CASE WHEN event_date > submitted_day THEN 'after_submission' ELSE 'before_start' END AS problem
FROM dated
WHERE event_date > submitted_day OR event_date < DATE '2022-01-01'
