-- Visitors who came on at least two different days.
WITH latest AS (
    SELECT DISTINCT ON (submission_id) *
    FROM submissions
    ORDER BY submission_id, submitted_at DESC
),
v AS (SELECT coalesce(Visitor_s_Contact, lower(trim(Visitor_s_name))) AS visitor, Date_of_Visit FROM latest
      WHERE Section = 'Visitors' AND Date_of_Visit IS NOT NULL)
SELECT visitor, CAST(count(*) AS BIGINT) AS visits, CAST(count(DISTINCT Date_of_Visit) AS BIGINT) AS visit_days,
    min(Date_of_Visit) AS first_visit, max(Date_of_Visit) AS last_visit
FROM v WHERE visitor IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT Date_of_Visit) >= 2
