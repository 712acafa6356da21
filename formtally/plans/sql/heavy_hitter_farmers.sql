-- Farmers with at least 1% of the fingerling sales rows that name a farmer.
WITH f AS (
    SELECT lower(trim(Farmer_Name)) AS farmer, count(*) AS records
    FROM submissions WHERE Section = 'Fingerlings_Sales' AND Farmer_Name IS NOT NULL GROUP BY 1
),
t AS (SELECT farmer, records, sum(records) OVER () AS n FROM f)
SELECT farmer, CAST(records AS BIGINT) AS records, records / n AS share FROM t WHERE records >= 0.01 * n
