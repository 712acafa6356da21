-- Per pond: pairings, fish stocked, mean 1:k ratio and unreadable ratios.
WITH latest AS (
    SELECT DISTINCT ON (submission_id) *
    FROM submissions
    ORDER BY submission_id, submitted_at DESC
),
p AS (
    SELECT *, CASE WHEN regexp_matches(Stocking_Pairing_Ratio, '^1 *: *[0-9]+$')
                   THEN CAST(regexp_extract(Stocking_Pairing_Ratio, '^1 *: *([0-9]+)$', 1) AS BIGINT) END AS k
    FROM latest WHERE Section = 'Pond_Pairing'
)
SELECT Pond_Number, CAST(count(*) AS BIGINT) AS pairings,
    CAST(coalesce(sum(Females_Stocked), 0) AS BIGINT) AS females,
    CAST(coalesce(sum(Males_Stocked), 0) AS BIGINT) AS males, avg(k) AS mean_ratio,
    CAST(count(*) FILTER (WHERE Stocking_Pairing_Ratio IS NOT NULL AND k IS NULL) AS BIGINT) AS unparsed
FROM p GROUP BY 1
