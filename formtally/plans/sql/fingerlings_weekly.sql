-- Fingerlings sold per species and week (strict cells, lenient row total), sorted, with a footer of column totals.
WITH cells AS (
    SELECT Fingerlings_Sold AS label,
        coalesce(CAST((dayofyear(Fingerling_Sale_Date) - 1) // 7 + 1 AS INTEGER), 99) AS p,
        CASE WHEN count(Numbers_Sold) = count(*) THEN sum(Numbers_Sold) END AS cell,
        count(*) AS n_rows,
        count(Numbers_Sold) AS n_values,
        sum(Numbers_Sold) AS value_sum
    FROM submissions
    WHERE Section = 'Fingerlings_Sales'
    GROUP BY 1, 2
),
body AS (
    SELECT label,
        CAST(max(cell) FILTER (WHERE p = 1) AS BIGINT) AS Week_1,
        CAST(max(cell) FILTER (WHERE p = 2) AS BIGINT) AS Week_2,
        CAST(max(cell) FILTER (WHERE p = 3) AS BIGINT) AS Week_3,
        CAST(max(cell) FILTER (WHERE p = 4) AS BIGINT) AS Week_4,
        CAST(max(cell) FILTER (WHERE p = 5) AS BIGINT) AS Week_5,
        CAST(max(cell) FILTER (WHERE p = 6) AS BIGINT) AS Week_6,
        CAST(max(cell) FILTER (WHERE p = 7) AS BIGINT) AS Week_7,
        CAST(max(cell) FILTER (WHERE p = 8) AS BIGINT) AS Week_8,
        CAST(max(cell) FILTER (WHERE p = 9) AS BIGINT) AS Week_9,
        CAST(max(cell) FILTER (WHERE p = 10) AS BIGINT) AS Week_10,
        CAST(max(cell) FILTER (WHERE p = 11) AS BIGINT) AS Week_11,
        CAST(max(cell) FILTER (WHERE p = 12) AS BIGINT) AS Week_12,
        CAST(max(cell) FILTER (WHERE p = 13) AS BIGINT) AS Week_13,
        CAST(max(cell) FILTER (WHERE p = 14) AS BIGINT) AS Week_14,
        CAST(max(cell) FILTER (WHERE p = 15) AS BIGINT) AS Week_15,
        CAST(max(cell) FILTER (WHERE p = 16) AS BIGINT) AS Week_16,
        CAST(max(cell) FILTER (WHERE p = 17) AS BIGINT) AS Week_17,
        CAST(max(cell) FILTER (WHERE p = 18) AS BIGINT) AS Week_18,
        CAST(max(cell) FILTER (WHERE p = 19) AS BIGINT) AS Week_19,
        CAST(max(cell) FILTER (WHERE p = 20) AS BIGINT) AS Week_20,
        CAST(max(cell) FILTER (WHERE p = 21) AS BIGINT) AS Week_21,
        CAST(max(cell) FILTER (WHERE p = 22) AS BIGINT) AS Week_22,
        CAST(max(cell) FILTER (WHERE p = 23) AS BIGINT) AS Week_23,
        CAST(max(cell) FILTER (WHERE p = 24) AS BIGINT) AS Week_24,
        CAST(max(cell) FILTER (WHERE p = 25) AS BIGINT) AS Week_25,
        CAST(max(cell) FILTER (WHERE p = 26) AS BIGINT) AS Week_26,
        CAST(max(cell) FILTER (WHERE p = 27) AS BIGINT) AS Week_27,
        CAST(max(cell) FILTER (WHERE p = 28) AS BIGINT) AS Week_28,
        CAST(max(cell) FILTER (WHERE p = 29) AS BIGINT) AS Week_29,
        CAST(max(cell) FILTER (WHERE p = 30) AS BIGINT) AS Week_30,
        CAST(max(cell) FILTER (WHERE p = 31) AS BIGINT) AS Week_31,
        CAST(max(cell) FILTER (WHERE p = 32) AS BIGINT) AS Week_32,
        CAST(max(cell) FILTER (WHERE p = 33) AS BIGINT) AS Week_33,
        CAST(max(cell) FILTER (WHERE p = 34) AS BIGINT) AS Week_34,
        CAST(max(cell) FILTER (WHERE p = 35) AS BIGINT) AS Week_35,
        CAST(max(cell) FILTER (WHERE p = 36) AS BIGINT) AS Week_36,
        CAST(max(cell) FILTER (WHERE p = 37) AS BIGINT) AS Week_37,
        CAST(max(cell) FILTER (WHERE p = 38) AS BIGINT) AS Week_38,
        CAST(max(cell) FILTER (WHERE p = 39) AS BIGINT) AS Week_39,
        CAST(max(cell) FILTER (WHERE p = 40) AS BIGINT) AS Week_40,
        CAST(max(cell) FILTER (WHERE p = 41) AS BIGINT) AS Week_41,
        CAST(max(cell) FILTER (WHERE p = 42) AS BIGINT) AS Week_42,
        CAST(max(cell) FILTER (WHERE p = 43) AS BIGINT) AS Week_43,
        CAST(max(cell) FILTER (WHERE p = 44) AS BIGINT) AS Week_44,
        CAST(max(cell) FILTER (WHERE p = 45) AS BIGINT) AS Week_45,
        CAST(max(cell) FILTER (WHERE p = 46) AS BIGINT) AS Week_46,
        CAST(max(cell) FILTER (WHERE p = 47) AS BIGINT) AS Week_47,
        CAST(max(cell) FILTER (WHERE p = 48) AS BIGINT) AS Week_48,
        CAST(max(cell) FILTER (WHERE p = 49) AS BIGINT) AS Week_49,
        CAST(max(cell) FILTER (WHERE p = 50) AS BIGINT) AS Week_50,
        CAST(max(cell) FILTER (WHERE p = 51) AS BIGINT) AS Week_51,
        CAST(max(cell) FILTER (WHERE p = 52) AS BIGINT) AS Week_52,
        CAST(max(cell) FILTER (WHERE p = 53) AS BIGINT) AS Week_53,
        CAST(max(cell) FILTER (WHERE p = 99) AS BIGINT) AS Week_NA,
        CAST(sum(coalesce(cell, 0)) AS BIGINT) AS Total
    FROM cells
    GROUP BY label
)
SELECT label AS Fingerlings_Sold, Week_1, Week_2, Week_3, Week_4, Week_5, Week_6, Week_7, Week_8, Week_9, Week_10, Week_11, Week_12, Week_13, Week_14, Week_15, Week_16, Week_17, Week_18, Week_19, Week_20, Week_21, Week_22, Week_23, Week_24, Week_25, Week_26, Week_27, Week_28, Week_29, Week_30, Week_31, Week_32, Week_33, Week_34, Week_35, Week_36, Week_37, Week_38, Week_39, Week_40, Week_41, Week_42, Week_43, Week_44, Week_45, Week_46, Week_47, Week_48, Week_49, Week_50, Week_51, Week_52, Week_53, Week_NA, Total, false AS is_total,
    CAST(row_number() OVER (ORDER BY Total DESC NULLS LAST, label ASC NULLS LAST) AS INTEGER) AS row_order
FROM body
UNION ALL
SELECT 'Total',
    CAST(coalesce(sum(Week_1), 0) AS BIGINT),
    CAST(coalesce(sum(Week_2), 0) AS BIGINT),
    CAST(coalesce(sum(Week_3), 0) AS BIGINT),
    CAST(coalesce(sum(Week_4), 0) AS BIGINT),
    CAST(coalesce(sum(Week_5), 0) AS BIGINT),
    CAST(coalesce(sum(Week_6), 0) AS BIGINT),
    CAST(coalesce(sum(Week_7), 0) AS BIGINT),
    CAST(coalesce(sum(Week_8), 0) AS BIGINT),
    CAST(coalesce(sum(Week_9), 0) AS BIGINT),
    CAST(coalesce(sum(Week_10), 0) AS BIGINT),
    CAST(coalesce(sum(Week_11), 0) AS BIGINT),
    CAST(coalesce(sum(Week_12), 0) AS BIGINT),
    CAST(coalesce(sum(Week_13), 0) AS BIGINT),
    CAST(coalesce(sum(Week_14), 0) AS BIGINT),
    CAST(coalesce(sum(Week_15), 0) AS BIGINT),
    CAST(coalesce(sum(Week_16), 0) AS BIGINT),
    CAST(coalesce(sum(Week_17), 0) AS BIGINT),
    CAST(coalesce(sum(Week_18), 0) AS BIGINT),
    CAST(coalesce(sum(Week_19), 0) AS BIGINT),
    CAST(coalesce(sum(Week_20), 0) AS BIGINT),
    CAST(coalesce(sum(Week_21), 0) AS BIGINT),
    CAST(coalesce(sum(Week_22), 0) AS BIGINT),
    CAST(coalesce(sum(Week_23), 0) AS BIGINT),
    CAST(coalesce(sum(Week_24), 0) AS BIGINT),
    CAST(coalesce(sum(Week_25), 0) AS BIGINT),
    CAST(coalesce(sum(Week_26), 0) AS BIGINT),
    CAST(coalesce(sum(Week_27), 0) AS BIGINT),
    CAST(coalesce(sum(Week_28), 0) AS BIGINT),
    CAST(coalesce(sum(Week_29), 0) AS BIGINT),
    CAST(coalesce(sum(Week_30), 0) AS BIGINT),
    CAST(coalesce(sum(Week_31), 0) AS BIGINT),
    CAST(coalesce(sum(Week_32), 0) AS BIGINT),
    CAST(coalesce(sum(Week_33), 0) AS BIGINT),
    CAST(coalesce(sum(Week_34), 0) AS BIGINT),
    CAST(coalesce(sum(Week_35), 0) AS BIGINT),
    CAST(coalesce(sum(Week_36), 0) AS BIGINT),
    CAST(coalesce(sum(Week_37), 0) AS BIGINT),
    CAST(coalesce(sum(Week_38), 0) AS BIGINT),
    CAST(coalesce(sum(Week_39), 0) AS BIGINT),
    CAST(coalesce(sum(Week_40), 0) AS BIGINT),
    CAST(coalesce(sum(Week_41), 0) AS BIGINT),
    CAST(coalesce(sum(Week_42), 0) AS BIGINT),
    CAST(coalesce(sum(Week_43), 0) AS BIGINT),
    CAST(coalesce(sum(Week_44), 0) AS BIGINT),
    CAST(coalesce(sum(Week_45), 0) AS BIGINT),
    CAST(coalesce(sum(Week_46), 0) AS BIGINT),
    CAST(coalesce(sum(Week_47), 0) AS BIGINT),
    CAST(coalesce(sum(Week_48), 0) AS BIGINT),
    CAST(coalesce(sum(Week_49), 0) AS BIGINT),
    CAST(coalesce(sum(Week_50), 0) AS BIGINT),
    CAST(coalesce(sum(Week_51), 0) AS BIGINT),
    CAST(coalesce(sum(Week_52), 0) AS BIGINT),
    CAST(coalesce(sum(Week_53), 0) AS BIGINT),
    CAST(coalesce(sum(Week_NA), 0) AS BIGINT),
    CAST(coalesce(sum(Total), 0) AS BIGINT),
    true,
    CAST(count(*) + 1 AS INTEGER)
FROM body
