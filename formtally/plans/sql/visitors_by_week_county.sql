-- Visits per week (seven-day blocks from 1 January) and typed county.
SELECT CAST((dayofyear(Date_of_Visit) - 1) // 7 + 1 AS INTEGER) AS Week, Visitor_s_County,
    CAST(count(*) AS BIGINT) AS Visitors
FROM submissions WHERE Section = 'Visitors'
GROUP BY 1, 2
