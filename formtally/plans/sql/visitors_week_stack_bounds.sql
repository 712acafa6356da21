-- Stacked-bar segment bounds of weekly visits by county (county order, NULL last).
WITH counts AS (
    SELECT CAST((dayofyear(Date_of_Visit) - 1) // 7 + 1 AS INTEGER) AS Week, Visitor_s_County,
        CAST(count(*) AS BIGINT) AS Visitors
    FROM submissions WHERE Section = 'Visitors'
    GROUP BY 1, 2
)
SELECT Week, Visitor_s_County,
    CAST(sum(Visitors) OVER w - Visitors AS BIGINT) AS lower,
    CAST(sum(Visitors) OVER w AS BIGINT) AS upper
FROM counts
WINDOW w AS (PARTITION BY Week ORDER BY Visitor_s_County ASC NULLS LAST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
