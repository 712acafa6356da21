-- Share of filled values per form version and field over rows of the field's record type.
WITH v AS (SELECT DISTINCT ON (submission_id, submitted_at) * FROM submissions),
docs AS (SELECT form_version, Section, to_json(v) AS doc FROM v)
SELECT d.form_version, f.field_name, f.section, CAST(count(*) AS BIGINT) AS records,
    CAST(count(json_extract_string(d.doc, '$."' || f.field_name || '"')) AS BIGINT) AS filled,
    count(json_extract_string(d.doc, '$."' || f.field_name || '"')) / count(*) AS fill_rate
FROM docs d JOIN form_fields f ON d.Section = f.section
GROUP BY 1, 2, 3
