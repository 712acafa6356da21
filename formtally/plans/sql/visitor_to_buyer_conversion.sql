-- Per month of first visit: visitors, how many bought fingerlings or pre-ordered on or after it, and the share.
WITH latest AS (
    SELECT DISTINCT ON (submission_id) *
    FROM submissions
    ORDER BY submission_id, submitted_at DESC
),
visits AS (
    SELECT coalesce(Visitor_s_Contact,
                    lower(regexp_replace(Visitor_s_name, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'))) AS visitor,
        nullif(regexp_replace(Visitor_s_Contact, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '') AS phone,
        lower(regexp_replace(Visitor_s_name, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS name,
        Date_of_Visit AS day
    FROM latest WHERE Section = 'Visitors' AND Date_of_Visit IS NOT NULL
),
people AS (
    SELECT visitor, min(day) AS first_visit FROM visits WHERE visitor IS NOT NULL GROUP BY 1
),
bought AS (
    SELECT nullif(regexp_replace(Farmer_Contact, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '') AS phone,
        lower(regexp_replace(Farmer_Name, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')) AS name,
        Fingerling_Sale_Date AS day
    FROM latest WHERE Section = 'Fingerlings_Sales' AND Fingerling_Sale_Date IS NOT NULL
    UNION ALL
    SELECT nullif(regexp_replace(Customer_Contact, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), ''),
        lower(regexp_replace(Customer_Name, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')),
        Order_Date
    FROM latest WHERE Section = 'Pre-Orders' AND Order_Date IS NOT NULL
),
converted AS (
    SELECT p.visitor, p.first_visit,
        EXISTS (SELECT 1 FROM visits v JOIN bought b
                    ON (b.phone = v.phone OR b.name = v.name)
                WHERE v.visitor = p.visitor AND b.day >= p.first_visit) AS converted
    FROM people p
)
SELECT CAST(date_trunc('month', first_visit) AS DATE) AS month, CAST(count(*) AS BIGINT) AS visitors,
    CAST(count(*) FILTER (WHERE converted) AS BIGINT) AS converted,
    CAST(count(*) FILTER (WHERE converted) AS DOUBLE) / count(*) AS share
FROM converted GROUP BY 1
