-- Lateness per record type: versions, late versions, lower median and maximum.
WITH dated AS (
    SELECT DISTINCT submission_id, submitted_at, Section AS section,
        CASE Section WHEN 'Visitors' THEN Date_of_Visit WHEN 'Fingerlings_Sales' THEN Fingerling_Sale_Date
        WHEN 'General_Sales' THEN Sales_Date WHEN 'Food_Fish_Harvest' THEN Harvest_Date
        WHEN 'Pre-Orders' THEN Order_Date WHEN 'Official_Calls_and_Emails' THEN Call_Date
        WHEN 'Pond_Pairing' THEN Pairing_Date END AS event_date,
        CAST(timezone('UTC', submitted_at) AS DATE) AS submitted_day
    FROM submissions
    WHERE Section IN ('Visitors', 'Fingerlings_Sales', 'General_Sales', 'Food_Fish_Harvest', 'Pre-Orders', 'Official_Calls_and_Emails', 'Pond_Pairing')
),
l AS (
    SELECT section, date_diff('day', event_date, submitted_day) AS lateness
    FROM dated WHERE event_date IS NOT NULL
),
r AS (
    SELECT section, lateness,
        row_number() OVER (PARTITION BY section ORDER BY lateness) AS rn,
        count(*) OVER (PARTITION BY section) AS n
    FROM l
)
SELECT section, CAST(count(*) AS BIGINT) AS records,
    CAST(count(*) FILTER (WHERE lateness > 30) AS BIGINT) AS late_records,
    CAST(min(lateness) FILTER (WHERE rn = (n + 1) // 2) AS INTEGER) AS median_lateness,
    CAST(max(lateness) AS INTEGER) AS max_lateness
FROM r GROUP BY section
