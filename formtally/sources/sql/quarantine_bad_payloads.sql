-- Deliveries that cannot be decoded: not a JSON object, no _id, or an _id that is not an integer.
WITH p AS (
    SELECT payload_id, received_at, source, payload,
        CASE WHEN json_valid(payload) THEN payload END AS doc
    FROM submission_payloads
),
r AS (
    SELECT *,
        CASE WHEN doc IS NULL OR json_type(doc) <> 'OBJECT' THEN 'not_json'
             WHEN json_extract_string(doc, '$._id') IS NULL THEN 'no_id'
             WHEN NOT regexp_matches(json_extract_string(doc, '$._id'), '^-?[0-9]+$')
                  OR TRY_CAST(json_extract_string(doc, '$._id') AS BIGINT) IS NULL THEN 'bad_id'
        END AS reason
    FROM p
)
SELECT payload_id, received_at, source, reason, payload FROM r WHERE reason IS NOT NULL
