-- Pre-orders: order quantity per product ordered and month, lenient row total, label Product.
WITH cells AS (
    SELECT Product_Ordered AS label,
        coalesce(CAST(month(Order_Date) AS INTEGER), 99) AS p,
        CASE WHEN count(Order_Quantity) = count(*) THEN sum(Order_Quantity) END AS cell,
        count(*) AS n_rows,
        count(Order_Quantity) AS n_values,
        sum(Order_Quantity) AS value_sum
    FROM submissions
    WHERE Section = 'Pre-Orders'
    GROUP BY 1, 2
),
body AS (
    SELECT label,
        CAST(max(cell) FILTER (WHERE p = 1) AS BIGINT) AS Jan,
        CAST(max(cell) FILTER (WHERE p = 2) AS BIGINT) AS Feb,
        CAST(max(cell) FILTER (WHERE p = 3) AS BIGINT) AS Mar,
        CAST(max(cell) FILTER (WHERE p = 4) AS BIGINT) AS Apr,
        CAST(max(cell) FILTER (WHERE p = 5) AS BIGINT) AS May,
        CAST(max(cell) FILTER (WHERE p = 6) AS BIGINT) AS Jun,
        CAST(max(cell) FILTER (WHERE p = 7) AS BIGINT) AS Jul,
        CAST(max(cell) FILTER (WHERE p = 8) AS BIGINT) AS Aug,
        CAST(max(cell) FILTER (WHERE p = 9) AS BIGINT) AS Sep,
        CAST(max(cell) FILTER (WHERE p = 10) AS BIGINT) AS Oct,
        CAST(max(cell) FILTER (WHERE p = 11) AS BIGINT) AS Nov,
        CAST(max(cell) FILTER (WHERE p = 12) AS BIGINT) AS Dec,
        CAST(max(cell) FILTER (WHERE p = 99) AS BIGINT) AS NA,
        CAST(sum(coalesce(cell, 0)) AS BIGINT) AS Total
    FROM cells
    GROUP BY label
)
SELECT label AS Product, Jan, Feb, Mar, Apr, May, Jun, Jul, Aug, Sep, Oct, Nov, Dec, NA, Total, false AS is_total,
    CAST(row_number() OVER (ORDER BY Total DESC NULLS LAST, label ASC NULLS LAST) AS INTEGER) AS row_order
FROM body
UNION ALL
SELECT 'Total',
    CAST(coalesce(sum(Jan), 0) AS BIGINT),
    CAST(coalesce(sum(Feb), 0) AS BIGINT),
    CAST(coalesce(sum(Mar), 0) AS BIGINT),
    CAST(coalesce(sum(Apr), 0) AS BIGINT),
    CAST(coalesce(sum(May), 0) AS BIGINT),
    CAST(coalesce(sum(Jun), 0) AS BIGINT),
    CAST(coalesce(sum(Jul), 0) AS BIGINT),
    CAST(coalesce(sum(Aug), 0) AS BIGINT),
    CAST(coalesce(sum(Sep), 0) AS BIGINT),
    CAST(coalesce(sum(Oct), 0) AS BIGINT),
    CAST(coalesce(sum(Nov), 0) AS BIGINT),
    CAST(coalesce(sum(Dec), 0) AS BIGINT),
    CAST(coalesce(sum(NA), 0) AS BIGINT),
    CAST(coalesce(sum(Total), 0) AS BIGINT),
    true,
    CAST(count(*) + 1 AS INTEGER)
FROM body
