-- Rows of record type Food_Fish_Harvest with the dataset's columns.
SELECT Harvest_Date, Pond_Harvested, Species_Harvested, Number_Harvested, Total_Weight_Harvested
FROM submissions WHERE Section = 'Food_Fish_Harvest'
