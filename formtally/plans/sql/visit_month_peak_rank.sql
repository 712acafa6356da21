-- Months of the visitor log ranked by their busiest typed-county cell.
WITH c AS (
    SELECT coalesce(month(Date_of_Visit), 13) AS m, Visitor_s_County, count(*) AS n
    FROM submissions WHERE Section = 'Visitors' GROUP BY 1, 2
),
p AS (SELECT m, max(n) AS peak FROM c GROUP BY 1)
SELECT CASE WHEN m = 13 THEN 'NA' ELSE strftime(make_date(2000, m, 1), '%b') END AS month,
    CAST(peak AS BIGINT) AS peak, CAST(row_number() OVER (ORDER BY peak DESC, m) AS INTEGER) AS peak_rank
FROM p
