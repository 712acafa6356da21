-- Per species and month: fingerlings sold next to kilograms harvested.
WITH latest AS (
    SELECT DISTINCT ON (submission_id) *
    FROM submissions
    ORDER BY submission_id, submitted_at DESC
),
u AS (
    SELECT upper(trim(Fingerlings_Sold)) AS species, CAST(date_trunc('month', Fingerling_Sale_Date) AS DATE) AS month,
        coalesce(Numbers_Sold, 0) AS sold, 0 AS kg
    FROM latest WHERE Section = 'Fingerlings_Sales' AND Fingerling_Sale_Date IS NOT NULL AND Fingerlings_Sold IS NOT NULL
    UNION ALL
    SELECT upper(trim(Species_Harvested)), CAST(date_trunc('month', Harvest_Date) AS DATE), 0,
        coalesce(Total_Weight_Harvested, 0)
    FROM latest WHERE Section = 'Food_Fish_Harvest' AND Harvest_Date IS NOT NULL AND Species_Harvested IS NOT NULL
)
SELECT species, month, CAST(sum(sold) AS BIGINT) AS fingerlings_sold, CAST(sum(kg) AS DECIMAL(28,2)) AS harvested_kg
FROM u GROUP BY 1, 2
