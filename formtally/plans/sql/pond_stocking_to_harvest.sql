-- Per pond and year: fish stocked against weight and fish harvested.
WITH latest AS (
    SELECT DISTINCT ON (submission_id) *
    FROM submissions
    ORDER BY submission_id, submitted_at DESC
),
u AS (
    SELECT Pond_Number AS pond, CAST(year(Pairing_Date) AS INTEGER) AS year,
        coalesce(Females_Stocked, 0) + coalesce(Males_Stocked, 0) AS stocked, 0 AS kg, 0 AS fish
    FROM latest WHERE Section = 'Pond_Pairing' AND Pond_Number IS NOT NULL AND Pairing_Date IS NOT NULL
    UNION ALL
    SELECT Pond_Harvested, CAST(year(Harvest_Date) AS INTEGER), 0,
        coalesce(Total_Weight_Harvested, 0), coalesce(Number_Harvested, 0)
    FROM latest WHERE Section = 'Food_Fish_Harvest' AND Pond_Harvested IS NOT NULL AND Harvest_Date IS NOT NULL
)
SELECT pond, year, CAST(sum(stocked) AS BIGINT) AS stocked, CAST(sum(kg) AS DECIMAL(28,2)) AS harvested_kg,
    CAST(sum(fish) AS BIGINT) AS fish_harvested
FROM u GROUP BY 1, 2
