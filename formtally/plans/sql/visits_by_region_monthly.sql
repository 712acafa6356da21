-- Visits and visiting people per month and region of the matched county.
SELECT CAST(date_trunc('month', s.Date_of_Visit) AS DATE) AS month,
    CASE WHEN c.County IS NULL THEN 'UNMATCHED' ELSE c.region_name END AS region,
    CAST(count(*) AS BIGINT) AS visits, CAST(coalesce(sum(s.Visitor_Group_Size), 0) AS BIGINT) AS people
FROM submissions s LEFT JOIN counties c ON upper(trim(s.Visitor_s_County)) = c.County
WHERE s.Section = 'Visitors' AND s.Date_of_Visit IS NOT NULL
GROUP BY 1, 2
