-- The twenty farmers who bought the most fingerlings.
WITH latest AS (
    SELECT DISTINCT ON (submission_id) *
    FROM submissions
    ORDER BY submission_id, submitted_at DESC
),
buyers AS (
    SELECT *, lower(trim(Farmer_Name)) AS farmer FROM latest
    WHERE Section = 'Fingerlings_Sales' AND Farmer_Name IS NOT NULL
),
f AS (
    SELECT farmer, CAST(coalesce(sum(Numbers_Sold), 0) AS BIGINT) AS fingerlings,
        CAST(count(*) AS BIGINT) AS purchases
    FROM buyers GROUP BY 1
),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY fingerlings DESC, farmer ASC) AS INTEGER) AS position FROM f)
SELECT * FROM r WHERE position <= 20
