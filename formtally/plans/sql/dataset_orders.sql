-- Rows of record type Pre-Orders with the dataset's columns.
SELECT Order_Date, Customer_Name, Customer_Contact, Product_Ordered, Order_Quantity, Order_Delivery_Date
FROM submissions WHERE Section = 'Pre-Orders'
