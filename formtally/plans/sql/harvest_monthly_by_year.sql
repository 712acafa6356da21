-- Strict monthly harvested weight per species with the year as a key.
SELECT CAST(year(Harvest_Date) AS INTEGER) AS year, CAST(month(Harvest_Date) AS INTEGER) AS month, Species_Harvested,
    CAST(CASE WHEN count(Total_Weight_Harvested) = count(*) THEN sum(Total_Weight_Harvested) END AS DECIMAL(28,2)) AS weight,
    CAST(count(*) AS BIGINT) AS harvests
FROM submissions WHERE Section = 'Food_Fish_Harvest'
GROUP BY 1, 2, 3
