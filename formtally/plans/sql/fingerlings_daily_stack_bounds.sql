-- Stacked-bar segment bounds of the daily strict sums of Numbers_Sold by Fingerlings_Sold.
WITH daily AS (
    SELECT Fingerling_Sale_Date, Fingerlings_Sold,
        CASE WHEN count(Numbers_Sold) = count(*) THEN sum(Numbers_Sold) END AS v
    FROM submissions WHERE Section = 'Fingerlings_Sales'
    GROUP BY 1, 2
)
SELECT Fingerling_Sale_Date, Fingerlings_Sold,
    CAST(sum(v) OVER w - v AS BIGINT) AS lower,
    CAST(sum(v) OVER w AS BIGINT) AS upper
FROM daily
WHERE v IS NOT NULL
WINDOW w AS (PARTITION BY Fingerling_Sale_Date ORDER BY Fingerlings_Sold ASC NULLS LAST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
