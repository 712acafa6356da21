-- Rows of record type General_Sales with the dataset's columns.
SELECT Sales_Date, Product_Sold, Quantity_Sold, Sales_Total_Revenue, Payment_Mode, Receipt_number
FROM submissions WHERE Section = 'General_Sales'
