-- Stacked-bar segment bounds of the daily strict sums of Total_Weight_Harvested by Species_Harvested.
WITH daily AS (
    SELECT Harvest_Date, Species_Harvested,
        CASE WHEN count(Total_Weight_Harvested) = count(*) THEN sum(Total_Weight_Harvested) END AS v
    FROM submissions WHERE Section = 'Food_Fish_Harvest'
    GROUP BY 1, 2
)
SELECT Harvest_Date, Species_Harvested,
    CAST(sum(v) OVER w - v AS DECIMAL(28,2)) AS lower,
    CAST(sum(v) OVER w AS DECIMAL(28,2)) AS upper
FROM daily
WHERE v IS NOT NULL
WINDOW w AS (PARTITION BY Harvest_Date ORDER BY Species_Harvested ASC NULLS LAST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
