-- Per pond cycle (a pairing up to the pond's next pairing): stocked, harvested, kg per fish stocked.
WITH latest AS (
    SELECT DISTINCT ON (submission_id) *
    FROM submissions
    ORDER BY submission_id, submitted_at DESC
),
pairing AS (
    SELECT Pond_Number AS pond, Pairing_Date AS pairing_date,
        sum(coalesce(Females_Stocked, 0) + coalesce(Males_Stocked, 0)) AS stocked
    FROM latest WHERE Section = 'Pond_Pairing' AND Pond_Number IS NOT NULL AND Pairing_Date IS NOT NULL
    GROUP BY 1, 2
),
harvest AS (
    SELECT Pond_Harvested AS pond, Harvest_Date AS day,
        coalesce(Total_Weight_Harvested, 0) AS kg, coalesce(Number_Harvested, 0) AS fish
    FROM latest WHERE Section = 'Food_Fish_Harvest' AND Pond_Harvested IS NOT NULL AND Harvest_Date IS NOT NULL
),
placed AS (
    SELECT h.*, (SELECT max(p.pairing_date) FROM pairing p
                 WHERE p.pond = h.pond AND p.pairing_date < h.day) AS pairing_date
    FROM harvest h
)
SELECT p.pond, p.pairing_date, CAST(p.stocked AS BIGINT) AS stocked,
    CAST(count(h.day) AS BIGINT) AS harvests, max(h.day) AS last_harvest,
    CAST(coalesce(sum(h.kg), 0) AS DECIMAL(28,2)) AS harvested_kg,
    CAST(coalesce(sum(h.fish), 0) AS BIGINT) AS fish_harvested,
    CASE WHEN p.stocked > 0 THEN CAST(coalesce(sum(h.kg), 0) AS DOUBLE) / p.stocked END AS kg_per_fish_stocked
FROM pairing p LEFT JOIN placed h ON h.pond = p.pond AND h.pairing_date = p.pairing_date
GROUP BY p.pond, p.pairing_date, p.stocked
