-- Values typed in several spellings differing only in case or surrounding spaces.
WITH v(field, raw) AS (
    SELECT 'Fingerlings_Sold', Fingerlings_Sold FROM submissions UNION ALL
    SELECT 'Species_Harvested', Species_Harvested FROM submissions UNION ALL
    SELECT 'Product_Sold', Product_Sold FROM submissions UNION ALL
    SELECT 'Product_Ordered', Product_Ordered FROM submissions UNION ALL
    SELECT 'Visitor_s_County', Visitor_s_County FROM submissions UNION ALL
    SELECT 'Farmer_County', Farmer_County FROM submissions UNION ALL
    SELECT 'Section', Section FROM submissions
)
SELECT field, upper(trim(raw)) AS normal_form, CAST(count(DISTINCT raw) AS BIGINT) AS spellings,
    CAST(count(*) AS BIGINT) AS occurrences
FROM v WHERE raw IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT raw) > 1
