-- Page 3 (size 10) of the sales dataset by amount descending, other columns ascending, NULLs last.
WITH ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY Sales_Total_Revenue DESC NULLS LAST,
            Sales_Date ASC NULLS LAST, Product_Sold ASC NULLS LAST, Quantity_Sold ASC NULLS LAST,
            Payment_Mode ASC NULLS LAST, Receipt_number ASC NULLS LAST) AS BIGINT) AS position,
        Sales_Date, Product_Sold, Quantity_Sold, Sales_Total_Revenue, Payment_Mode, Receipt_number
    FROM submissions WHERE Section = 'General_Sales'
)
SELECT * FROM ranked WHERE position BETWEEN 31 AND 40
