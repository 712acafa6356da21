-- Harvested weight per species and month with a lenient all-month total, sorted, with a footer of column totals.
WITH cells AS (
    SELECT Species_Harvested AS label,
        coalesce(CAST(month(Harvest_Date) AS INTEGER), 99) AS p,
        CASE WHEN count(Total_Weight_Harvested) = count(*) THEN sum(Total_Weight_Harvested) END AS cell,
        count(*) AS n_rows,
        count(Total_Weight_Harvested) AS n_values,
        sum(Total_Weight_Harvested) AS value_sum
    FROM submissions
    WHERE Section = 'Food_Fish_Harvest'
    GROUP BY 1, 2
),
body AS (
    SELECT label,
        CAST(max(cell) FILTER (WHERE p = 1) AS DECIMAL(28,2)) AS Jan,
        CAST(max(cell) FILTER (WHERE p = 2) AS DECIMAL(28,2)) AS Feb,
        CAST(max(cell) FILTER (WHERE p = 3) AS DECIMAL(28,2)) AS Mar,
        CAST(max(cell) FILTER (WHERE p = 4) AS DECIMAL(28,2)) AS Apr,
        CAST(max(cell) FILTER (WHERE p = 5) AS DECIMAL(28,2)) AS May,
        CAST(max(cell) FILTER (WHERE p = 6) AS DECIMAL(28,2)) AS Jun,
        CAST(max(cell) FILTER (WHERE p = 7) AS DECIMAL(28,2)) AS Jul,
        CAST(max(cell) FILTER (WHERE p = 8) AS DECIMAL(28,2)) AS Aug,
        CAST(max(cell) FILTER (WHERE p = 9) AS DECIMAL(28,2)) AS Sep,
        CAST(max(cell) FILTER (WHERE p = 10) AS DECIMAL(28,2)) AS Oct,
        CAST(max(cell) FILTER (WHERE p = 11) AS DECIMAL(28,2)) AS Nov,
        CAST(max(cell) FILTER (WHERE p = 12) AS DECIMAL(28,2)) AS Dec,
        CAST(max(cell) FILTER (WHERE p = 99) AS DECIMAL(28,2)) AS NA,
        CAST(sum(coalesce(cell, 0)) AS DECIMAL(28,2)) AS Total
    FROM cells
    GROUP BY label
)
SELECT label AS Species_Harvested, Jan, Feb, Mar, Apr, May, Jun, Jul, Aug, Sep, Oct, Nov, Dec, NA, Total, false AS is_total,
    CAST(row_number() OVER (ORDER BY Total DESC NULLS LAST, label ASC NULLS LAST) AS INTEGER) AS row_order
FROM body
UNION ALL
SELECT 'Total',
    CAST(coalesce(sum(Jan), 0) AS DECIMAL(28,2)),
    CAST(coalesce(sum(Feb), 0) AS DECIMAL(28,2)),
    CAST(coalesce(sum(Mar), 0) AS DECIMAL(28,2)),
    CAST(coalesce(sum(Apr), 0) AS DECIMAL(28,2)),
    CAST(coalesce(sum(May), 0) AS DECIMAL(28,2)),
    CAST(coalesce(sum(Jun), 0) AS DECIMAL(28,2)),
    CAST(coalesce(sum(Jul), 0) AS DECIMAL(28,2)),
    CAST(coalesce(sum(Aug), 0) AS DECIMAL(28,2)),
    CAST(coalesce(sum(Sep), 0) AS DECIMAL(28,2)),
    CAST(coalesce(sum(Oct), 0) AS DECIMAL(28,2)),
    CAST(coalesce(sum(Nov), 0) AS DECIMAL(28,2)),
    CAST(coalesce(sum(Dec), 0) AS DECIMAL(28,2)),
    CAST(coalesce(sum(NA), 0) AS DECIMAL(28,2)),
    CAST(coalesce(sum(Total), 0) AS DECIMAL(28,2)),
    true,
    CAST(count(*) + 1 AS INTEGER)
FROM body
