-- Strict sum of Numbers_Sold per Fingerling_Sale_Date and Fingerlings_Sold.
SELECT Fingerling_Sale_Date, Fingerlings_Sold,
    CAST(CASE WHEN count(Numbers_Sold) = count(*) THEN sum(Numbers_Sold) END AS BIGINT) AS Numbers_Sold
FROM submissions WHERE Section = 'Fingerlings_Sales'
GROUP BY 1, 2
