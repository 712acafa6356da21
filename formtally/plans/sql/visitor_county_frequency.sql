-- Visits per typed county, largest first.
WITH c AS (SELECT Visitor_s_County, count(*) AS visits FROM submissions WHERE Section = 'Visitors' GROUP BY 1)
SELECT Visitor_s_County, CAST(visits AS BIGINT) AS visits,
    CAST(row_number() OVER (ORDER BY visits DESC, Visitor_s_County ASC NULLS LAST) AS INTEGER) AS position
FROM c
