-- Strict sum of Total_Weight_Harvested per Harvest_Date and Species_Harvested.
SELECT Harvest_Date, Species_Harvested,
    CAST(CASE WHEN count(Total_Weight_Harvested) = count(*) THEN sum(Total_Weight_Harvested) END AS DECIMAL(28,2)) AS Harvested_Weight
FROM submissions WHERE Section = 'Food_Fish_Harvest'
GROUP BY 1, 2
