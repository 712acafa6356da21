-- Fingerling unit prices per sale month and species, with the value sold.
SELECT CAST(date_trunc('month', Fingerling_Sale_Date) AS DATE) AS month, Fingerlings_Sold,
    CAST(count(*) AS BIGINT) AS sales,
    CAST(count(Fingerling_Unit_Price) AS BIGINT) AS priced,
    avg(CAST(Fingerling_Unit_Price AS DOUBLE)) AS mean_price,
    min(Fingerling_Unit_Price) AS min_price,
    max(Fingerling_Unit_Price) AS max_price,
    CAST(coalesce(sum(Numbers_Sold), 0) AS BIGINT) AS fingerlings,
    CAST(coalesce(sum(Fingerling_Unit_Price * Numbers_Sold), 0) AS DECIMAL(38,2)) AS value
FROM submissions
WHERE Section = 'Fingerlings_Sales' AND Fingerling_Sale_Date IS NOT NULL
GROUP BY 1, 2
