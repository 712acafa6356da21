-- Rows per raw record-type value, whether it is a code, and the code it folds to.
WITH codes(code) AS (VALUES ('Visitors'), ('Fingerlings_Sales'), ('General_Sales'), ('Food_Fish_Harvest'),
    ('Pre-Orders'), ('Official_Calls_and_Emails'), ('Pond_Pairing')),
counts AS (SELECT Section AS section, CAST(count(*) AS BIGINT) AS row_count FROM submissions GROUP BY 1)
SELECT c.section, c.row_count, coalesce(c.section IN ('Visitors', 'Fingerlings_Sales', 'General_Sales', 'Food_Fish_Harvest', 'Pre-Orders', 'Official_Calls_and_Emails', 'Pond_Pairing'), false) AS known, k.code AS folded
FROM counts c LEFT JOIN codes k ON lower(trim(c.section)) = lower(k.code)
