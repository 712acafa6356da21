-- Counties joined to visit counts per typed spelling, upper-cased after counting.
WITH counts AS (
    SELECT Visitor_s_County, CAST(count(*) AS BIGINT) AS Visitors
    FROM submissions WHERE Section = 'Visitors' AND Visitor_s_County IS NOT NULL
    GROUP BY 1
)
SELECT c.County, c.county_code, c.region_name, c.geometry, n.Visitors
FROM counties c LEFT JOIN counts n ON c.County = upper(n.Visitor_s_County)
