-- Typed county values matching no county after trimming and upper-casing.
WITH t(field, value) AS (
    SELECT 'Visitor_s_County', Visitor_s_County FROM submissions WHERE Section = 'Visitors'
    UNION ALL
    SELECT 'Farmer_County', Farmer_County FROM submissions WHERE Section = 'Fingerlings_Sales'
)
SELECT field, value, CAST(count(*) AS BIGINT) AS occurrences
FROM t WHERE value IS NOT NULL AND upper(trim(value)) NOT IN (SELECT County FROM counties)
GROUP BY 1, 2
