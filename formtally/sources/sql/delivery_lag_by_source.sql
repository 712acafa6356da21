-- Seconds from device submission time (UTC) to arrival, per delivery channel.
WITH p AS (
    SELECT source, received_at, CASE WHEN json_valid(payload) THEN payload END AS doc
    FROM submission_payloads
),
t AS (
    SELECT source, received_at,
        CASE WHEN json_type(doc) = 'OBJECT' THEN json_extract_string(doc, '$._submission_time') END AS sent
    FROM p
),
l AS (
    SELECT source,
        CASE WHEN regexp_matches(sent, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$')
             THEN date_diff('second', TRY_CAST(sent AS TIMESTAMP), timezone('UTC', received_at)) END AS lag
    FROM t
),
r AS (
    SELECT source, lag,
        row_number() OVER (PARTITION BY source, lag IS NULL ORDER BY lag) AS rn,
        count(lag) OVER (PARTITION BY source) AS n
    FROM l
)
SELECT source, CAST(count(lag) AS BIGINT) AS deliveries,
    CAST(min(lag) FILTER (WHERE lag IS NOT NULL AND rn = (n + 1) // 2) AS BIGINT) AS median_lag,
    CAST(count(*) FILTER (WHERE lag > 86400) AS BIGINT) AS over_day,
    CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS negative,
    CAST(count(*) FILTER (WHERE lag IS NULL) AS BIGINT) AS unreadable
FROM r GROUP BY source
