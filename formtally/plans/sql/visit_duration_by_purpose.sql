-- Minutes between typed arrival and departure times per purpose of visit.
WITH latest AS (
    SELECT DISTINCT ON (submission_id) *
    FROM submissions
    ORDER BY submission_id, submitted_at DESC
),
v AS (
    SELECT Visit_Purpose,
        CASE WHEN regexp_matches(Visitor_Time_In, '^([01][0-9]|2[0-3]):[0-5][0-9]$')
              AND regexp_matches(Visitor_Time_Out, '^([01][0-9]|2[0-3]):[0-5][0-9]$')
             THEN (CAST(substr(Visitor_Time_Out, 1, 2) AS INTEGER) * 60 + CAST(substr(Visitor_Time_Out, 4, 2) AS INTEGER))
                - (CAST(substr(Visitor_Time_In, 1, 2) AS INTEGER) * 60 + CAST(substr(Visitor_Time_In, 4, 2) AS INTEGER))
        END AS span
    FROM latest WHERE Section = 'Visitors'
)
SELECT Visit_Purpose, CAST(count(*) AS BIGINT) AS visits,
    CAST(count(*) FILTER (WHERE span >= 0) AS BIGINT) AS timed,
    avg(span) FILTER (WHERE span >= 0) AS mean_minutes,
    CAST(max(span) FILTER (WHERE span >= 0) AS INTEGER) AS max_minutes,
    CAST(count(*) FILTER (WHERE span < 0) AS BIGINT) AS bad_times
FROM v GROUP BY 1
