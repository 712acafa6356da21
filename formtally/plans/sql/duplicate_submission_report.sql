-- Records in more than one row: copies, versions and their time span.
SELECT submission_id, CAST(count(*) AS BIGINT) AS copies,
    CAST(count(DISTINCT submitted_at) AS BIGINT) AS versions,
    min(submitted_at) AS first_submitted_at, max(submitted_at) AS last_submitted_at,
    CAST(count(*) - count(DISTINCT submitted_at) AS BIGINT) AS identical_copies
FROM submissions
GROUP BY submission_id
HAVING count(*) > 1
