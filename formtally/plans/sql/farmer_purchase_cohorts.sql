-- Buyers by month of first purchase and how many buy in each later month.
WITH latest AS (
    SELECT DISTINCT ON (submission_id) *
    FROM submissions
    ORDER BY submission_id, submitted_at DESC
),
buyers AS (
    SELECT *, lower(trim(Farmer_Name)) AS farmer FROM latest
    WHERE Section = 'Fingerlings_Sales' AND Farmer_Name IS NOT NULL
),
m AS (SELECT DISTINCT farmer, CAST(date_trunc('month', Fingerling_Sale_Date) AS DATE) AS month
      FROM buyers WHERE Fingerling_Sale_Date IS NOT NULL),
c AS (SELECT farmer, month, min(month) OVER (PARTITION BY farmer) AS cohort FROM m),
k AS (
    SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
        CAST(count(*) AS BIGINT) AS farmers
    FROM c GROUP BY 1, 2
)
SELECT k.cohort, k.months_since, k.farmers, s.farmers AS cohort_size
FROM k JOIN k s ON s.cohort = k.cohort AND s.months_since = 0
