-- Every county with its fingerling sales, distinct farmers and fingerlings sold.
WITH m AS (
    SELECT c.County, count(*) AS sales, count(DISTINCT lower(trim(s.Farmer_Name))) AS farmers,
        coalesce(sum(s.Numbers_Sold), 0) AS fingerlings
    FROM submissions s JOIN counties c ON upper(trim(s.Farmer_County)) = c.County
    WHERE s.Section = 'Fingerlings_Sales'
    GROUP BY 1
)
SELECT c.County, CAST(coalesce(m.sales, 0) AS BIGINT) AS sales,
    CAST(coalesce(m.farmers, 0) AS BIGINT) AS farmers, CAST(coalesce(m.fingerlings, 0) AS BIGINT) AS fingerlings
FROM counties c LEFT JOIN m USING (County)
