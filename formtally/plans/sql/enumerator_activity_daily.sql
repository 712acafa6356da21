-- Versions per enumerator account and UTC day, with the record types covered.
WITH v AS (SELECT DISTINCT submission_id, submitted_at, submitted_by, Section FROM submissions)
SELECT submitted_by, CAST(timezone('UTC', submitted_at) AS DATE) AS day,
    CAST(count(*) AS BIGINT) AS records,
    CAST(count(DISTINCT CASE WHEN Section IN ('Visitors', 'Fingerlings_Sales', 'General_Sales', 'Food_Fish_Harvest', 'Pre-Orders', 'Official_Calls_and_Emails', 'Pond_Pairing') THEN Section END) AS INTEGER) AS sections,
    min(submitted_at) AS first_at, max(submitted_at) AS last_at
FROM v GROUP BY 1, 2
