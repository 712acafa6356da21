-- Fingerling sales per matched farmer county (or UNMATCHED) and species.
SELECT coalesce(c.County, 'UNMATCHED') AS county, s.Fingerlings_Sold,
    CAST(count(*) AS BIGINT) AS sales, CAST(coalesce(sum(s.Numbers_Sold), 0) AS BIGINT) AS fingerlings
FROM submissions s LEFT JOIN counties c ON upper(trim(s.Farmer_County)) = c.County
WHERE s.Section = 'Fingerlings_Sales'
GROUP BY 1, 2
